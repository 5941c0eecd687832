-- Record, start, short-stop and long-stop counts per element and bucket.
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
SELECT * FROM counters
