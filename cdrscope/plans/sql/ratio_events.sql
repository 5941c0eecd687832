-- Stored buckets with many short stops or few starts.
WITH dslam_ids AS (
    SELECT CAST(row_number() OVER (ORDER BY bras, dslam) - 1 AS INTEGER) AS dslam_id, dslam
    FROM (SELECT dslam, min(bras) AS bras FROM stats_history GROUP BY dslam)
),
stored AS (
    SELECT DISTINCT ON (time_millis, bras, dslam) *,
           ((SELECT max(time_millis) FROM stats_history) - time_millis) // 1000 AS age_seconds
    FROM stats_history
)
SELECT 'short_stop' AS measure, age_seconds, dslam_id, dslam, short_stop_ratio AS ratio
FROM stored JOIN dslam_ids USING (dslam) WHERE short_stop_ratio >= 0.15
UNION ALL
SELECT 'start', age_seconds, dslam_id, dslam, start_ratio
FROM stored JOIN dslam_ids USING (dslam) WHERE start_ratio <= 0.45
