-- Newest statistics time per element and its age.
SELECT bras, dslam, max(time_millis) AS last_time_millis,
       CAST(trunc(((SELECT max(time_millis) FROM stats_history) - max(time_millis)) / 1000) AS BIGINT) AS age_seconds
FROM stats_history GROUP BY bras, dslam
