-- Open sessions per BRAS in the latest snapshot.
WITH latest AS (SELECT * FROM session_counts WHERE time_millis = (SELECT max(time_millis) FROM session_counts))
SELECT bras, CAST(coalesce(sum(sessions), 0) AS BIGINT) AS sessions FROM latest GROUP BY bras
