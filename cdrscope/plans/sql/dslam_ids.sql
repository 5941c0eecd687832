-- Dense DSLAM ids in (bras, dslam) order.
WITH dslam_ids AS (
    SELECT CAST(row_number() OVER (ORDER BY bras, dslam) - 1 AS INTEGER) AS dslam_id, dslam
    FROM (SELECT dslam, min(bras) AS bras FROM stats_history GROUP BY dslam)
)
SELECT dslam_id, dslam FROM dslam_ids
