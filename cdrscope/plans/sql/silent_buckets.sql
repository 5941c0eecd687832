-- Empty buckets of elements that had more than ten records just before.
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
SELECT c.time_millis + 120000 AS time_millis, c.bras, c.dslam, c.total AS previous_total
FROM counters c
WHERE c.total > 10
  AND c.time_millis + 120000 <= (SELECT max(time_millis) FROM counters)
  AND NOT EXISTS (SELECT 1 FROM counters n
                  WHERE n.bras = c.bras AND n.dslam = c.dslam AND n.time_millis = c.time_millis + 120000)
