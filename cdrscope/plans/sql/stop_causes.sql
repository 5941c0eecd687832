-- Stops per element, bucket and termination cause, with their share.
WITH enriched AS (
    SELECT *, (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis,
           bras || '/' || CAST((nas_port & 16777215) >> CASE WHEN contains(session_id, 'atm') THEN 16 ELSE 12 END AS VARCHAR) AS dslam,
           coalesce(nullif(regexp_replace(termination_cause, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'none') AS cause
    FROM acct_records
),
totals AS (
    SELECT time_millis, bras, dslam, count(*) AS total,
           count(*) FILTER (WHERE state = 'C') AS all_stops,
           count(*) FILTER (WHERE state = 'C' AND duration < 5) AS short_stops
    FROM enriched GROUP BY ALL
),
causes AS (
    SELECT time_millis, bras, dslam, cause, count(*) AS stops
    FROM enriched WHERE state = 'C' GROUP BY ALL
)
SELECT time_millis, bras, dslam, cause, stops, stops / all_stops AS share,
       CASE WHEN total > 10 THEN short_stops / total ELSE 0.0::DOUBLE END AS short_stop_ratio
FROM causes JOIN totals USING (time_millis, bras, dslam)
