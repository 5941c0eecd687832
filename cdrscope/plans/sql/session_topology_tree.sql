-- DSLAM nodes under BRAS nodes under the Global root, with totals.
WITH latest AS (SELECT * FROM session_counts WHERE time_millis = (SELECT max(time_millis) FROM session_counts))
SELECT dslam AS node, bras AS parent, CAST(sum(sessions) AS BIGINT) AS sessions FROM latest GROUP BY bras, dslam
UNION ALL
SELECT bras, 'Global', CAST(sum(sessions) AS BIGINT) FROM latest GROUP BY bras
UNION ALL
SELECT 'Global', NULL, CAST(coalesce(sum(sessions), 0) AS BIGINT) FROM latest
