-- Stored statistics per element and hour.
WITH stored AS (
    SELECT DISTINCT ON (time_millis, bras, dslam)
           (time_millis + 3599999) // 3600000 * 3600000 AS hour_end, bras, dslam, cdr_rate, start_ratio, short_stop_ratio,
           CAST(floor(cdr_rate * 120 + 0.5) AS BIGINT) AS n
    FROM stats_history
),
hours AS (
    SELECT hour_end AS time_millis, bras, dslam, sum(n) AS total, max(cdr_rate) AS peak_rate,
           sum(n * start_ratio) FILTER (WHERE n > 10) / sum(n) FILTER (WHERE n > 10) AS start_ratio,
           sum(n * short_stop_ratio) FILTER (WHERE n > 10) / sum(n) FILTER (WHERE n > 10) AS short_stop_ratio
    FROM stored GROUP BY hour_end, bras, dslam
),
changes AS (SELECT *, lag(total) OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS before FROM hours)
SELECT time_millis, bras, dslam, CAST(total AS DOUBLE) / 3600 AS cdr_rate, peak_rate,
       CASE WHEN before > 10 THEN CAST(total - before AS DOUBLE) / before ELSE 0.0 END AS rate_change,
       coalesce(start_ratio, 1.0) AS start_ratio, coalesce(short_stop_ratio, 0.0) AS short_stop_ratio
FROM changes
