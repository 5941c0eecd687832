-- Open sessions per element after all records, as the live counts publish them.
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
deciding AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY session_id
                   ORDER BY last_update DESC NULLS LAST, (state <> 'A') DESC NULLS LAST,
                            nas_port DESC NULLS LAST, bras DESC NULLS LAST, state DESC NULLS LAST,
                            phone DESC NULLS LAST, user_ip DESC NULLS LAST,
                            last_server DESC NULLS LAST) AS rn
        FROM enriched)
    WHERE rn = 1
),
open_sessions AS (SELECT * FROM deciding WHERE state = 'A')
SELECT bras, dslam, count(*) AS sessions
FROM open_sessions GROUP BY bras, dslam
