-- Stored rate history of the DSLAM with chart id 0.
WITH dslam_ids AS (
    SELECT CAST(row_number() OVER (ORDER BY bras, dslam) - 1 AS INTEGER) AS dslam_id, dslam
    FROM (SELECT dslam, min(bras) AS bras FROM stats_history GROUP BY dslam)
)
SELECT s.dslam, CAST(trunc(((SELECT max(time_millis) FROM stats_history) - s.time_millis) / 1000) AS BIGINT) AS age_seconds, s.cdr_rate
FROM stats_history s JOIN dslam_ids d ON d.dslam = s.dslam AND d.dslam_id = 0
