-- Rate events with age, DSLAM id and level.
WITH dslam_ids AS (
    SELECT CAST(row_number() OVER (ORDER BY bras, dslam) - 1 AS INTEGER) AS dslam_id, dslam
    FROM (SELECT dslam, min(bras) AS bras FROM stats_history GROUP BY dslam)
)
SELECT age_seconds, dslam_id, dslam, level FROM (
    SELECT CAST(trunc(((SELECT max(time_millis) FROM stats_history) - time_millis) / 1000) AS BIGINT) AS age_seconds, dslam,
           CASE WHEN rate_change < -0.5 THEN -2 WHEN rate_change < -0.25 THEN -1 WHEN rate_change > 0.25 THEN 1 END AS level
    FROM stats_history) e
JOIN dslam_ids USING (dslam)
WHERE level IS NOT NULL
