-- Stored session counts of the table-wide latest snapshot.
WITH latest AS (SELECT * FROM session_counts WHERE time_millis = (SELECT max(time_millis) FROM session_counts))
SELECT dslam, bras, sessions FROM latest
