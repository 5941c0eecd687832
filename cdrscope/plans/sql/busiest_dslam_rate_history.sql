-- Stored rate history of DSLAM 10.0.7.254/2, oldest first.
SELECT CAST(trunc(((SELECT max(time_millis) FROM stats_history) - time_millis) / 1000) AS BIGINT) AS age_seconds, cdr_rate
FROM stats_history WHERE dslam = '10.0.7.254/2'
ORDER BY time_millis
