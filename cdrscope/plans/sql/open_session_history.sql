-- Open sessions per element at the end of every bucket (range join over
-- each session's deciding record per bucket).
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
per_bucket AS (
    SELECT * FROM (
        SELECT session_id, time_millis, bras, dslam, state,
               row_number() OVER (PARTITION BY session_id, time_millis
                                  ORDER BY last_update DESC, (state <> 'A') DESC, nas_port DESC, bras DESC) AS rn
        FROM enriched)
    WHERE rn = 1
),
spans AS (
    SELECT *, lead(time_millis) OVER (PARTITION BY session_id ORDER BY time_millis) AS next_bucket
    FROM per_bucket
),
grid AS (
    SELECT g.t AS e
    FROM generate_series((SELECT min(time_millis) FROM enriched), (SELECT max(time_millis) FROM enriched), 120000) g(t)
)
SELECT g.e AS time_millis, s.bras, s.dslam, count(*) AS sessions
FROM spans s JOIN grid g
  ON g.e >= s.time_millis AND (s.next_bucket IS NULL OR g.e < s.next_bucket)
WHERE s.state = 'A'
GROUP BY g.e, s.bras, s.dslam
