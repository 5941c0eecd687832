-- Statistics of records paired from the event log, with day buckets.
WITH ev AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn,
           lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_ts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
recs AS (
    SELECT user_id, rn,
           CASE WHEN rn % 2 = 1 THEN 'A' ELSE 'C' END AS state,
           (CASE WHEN user_id % 7 = 0 THEN 'atm-' ELSE 'eth-' END) AS prefix,
           epoch_us(ts) // 1000000 AS secs,
           CASE WHEN rn % 2 = 1 THEN 0
                ELSE epoch_us(ts) // 1000000 - epoch_us(prev_ts) // 1000000 END AS duration,
           2147483648 + CAST(floor(sqrt(user_id % 50)) AS BIGINT)
               * (CASE WHEN user_id % 7 = 0 THEN 65536 ELSE 4096 END) + user_id % 4096 AS nas_port,
           '10.0.0.' || CAST(user_id % 3 AS VARCHAR) AS bras
    FROM ev
),
placed AS (
    SELECT *, bras || '/' || CAST(CASE WHEN prefix = 'atm-' THEN (nas_port & 16777215) >> 16
                                       ELSE (nas_port & 16777215) >> 12 END AS VARCHAR) AS dslam,
           (secs // 86400 + 1) * 86400000 AS time_millis
    FROM recs
),
counters AS (
    SELECT time_millis, bras, dslam,
           count(*) AS total,
           count(*) FILTER (WHERE state = 'A') AS starts,
           count(*) FILTER (WHERE state = 'C' AND duration < 3600) AS short_stops,
           count(*) FILTER (WHERE state = 'C' AND duration >= 3600) AS long_stops
    FROM placed
    GROUP BY time_millis, bras, dslam
)
SELECT time_millis, bras, dslam,
       CAST(total AS DOUBLE) / 86400 AS cdr_rate,
       CASE WHEN prev > 10 THEN CAST(total - prev AS DOUBLE) / CAST(prev AS DOUBLE) ELSE 0.0 END AS rate_change,
       CASE WHEN total > 10 THEN CAST(starts AS DOUBLE) / CAST(total AS DOUBLE) ELSE 1.0 END AS start_ratio,
       CASE WHEN total > 10 THEN CAST(short_stops AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS short_stop_ratio
FROM (SELECT *, lag(total) OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS prev FROM counters)
