-- Statistics per element and 120-second bucket of event time.
WITH enriched AS (
    SELECT *,
           bras || '/' || CAST(slot AS VARCHAR) AS dslam,
           (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis
    FROM (SELECT *,
                 CASE WHEN coalesce(contains(session_id, 'atm'), false)
                      THEN (nas_port & 16777215) >> 16
                      ELSE (nas_port & 16777215) >> 12 END AS slot
          FROM acct_records)
),
counters AS (
    SELECT time_millis, bras, dslam,
           count(*) AS total,
           count(*) FILTER (WHERE state = 'A') AS starts,
           count(*) FILTER (WHERE state = 'C' AND duration < 5) AS short_stops,
           count(*) FILTER (WHERE state = 'C' AND duration >= 5) AS long_stops
    FROM enriched
    GROUP BY time_millis, bras, dslam
)
SELECT time_millis, bras, dslam,
       CAST(total AS DOUBLE) / 120 AS cdr_rate,
       CASE WHEN prev > 10 THEN CAST(total - prev AS DOUBLE) / CAST(prev AS DOUBLE) ELSE 0.0 END AS rate_change,
       CASE WHEN total > 10 THEN CAST(starts AS DOUBLE) / CAST(total AS DOUBLE) ELSE 1.0 END AS start_ratio,
       CASE WHEN total > 10 THEN CAST(short_stops AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS short_stop_ratio
FROM (SELECT *, lag(total) OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS prev FROM counters)
