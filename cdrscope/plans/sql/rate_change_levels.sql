-- Stored rate changes classified into event levels -2, -1, +1.
SELECT * FROM (
    SELECT CAST(trunc(((SELECT max(time_millis) FROM stats_history) - time_millis) / 1000) AS BIGINT) AS age_seconds, dslam,
           CASE WHEN rate_change < -0.5 THEN -2 WHEN rate_change < -0.25 THEN -1 WHEN rate_change > 0.25 THEN 1 END AS level
    FROM stats_history)
WHERE level IS NOT NULL
