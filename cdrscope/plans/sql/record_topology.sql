-- Every record with its slot and DSLAM.
WITH enriched AS (
    SELECT *,
           bras || '/' || CAST(slot AS VARCHAR) AS dslam,
           (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis
    FROM (SELECT *,
                 CASE WHEN coalesce(contains(session_id, 'atm'), false)
                      THEN (nas_port & 16777215) >> 16
                      ELSE (nas_port & 16777215) >> 12 END AS slot
          FROM acct_records)
)
SELECT * EXCLUDE (time_millis) FROM enriched
