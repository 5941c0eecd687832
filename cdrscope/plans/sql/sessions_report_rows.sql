-- Sessions report rows: each latest DSLAM row, and sums per BRAS.
WITH latest AS (SELECT * FROM session_counts WHERE time_millis = (SELECT max(time_millis) FROM session_counts))
SELECT 'dslam' AS kind, dslam AS name, bras, sessions FROM latest
UNION ALL
SELECT 'bras', bras, bras, CAST(sum(sessions) AS BIGINT) FROM latest GROUP BY bras
