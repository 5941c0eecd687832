-- One row per session: its deciding record, and extremes over all its records.
WITH deciding AS (
    SELECT session_id, last_update, bras, state = 'A' AS is_open,
           bras || '/' || CAST((nas_port & 16777215) >> CASE WHEN contains(session_id, 'atm') THEN 16 ELSE 12 END AS VARCHAR) AS dslam
    FROM acct_records
    QUALIFY row_number() OVER (PARTITION BY session_id
                               ORDER BY last_update DESC, (state <> 'A') DESC, nas_port DESC, bras DESC) = 1
),
merged AS (
    SELECT session_id, max(phone) AS phone, min(start_time) AS start_time,
           CAST(max(duration) AS BIGINT) AS duration, max(bytes_down) AS bytes_down, max(bytes_up) AS bytes_up,
           max(nullif(regexp_replace(termination_cause, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS cause,
           count(*) AS records
    FROM acct_records GROUP BY session_id
)
SELECT session_id, phone, bras, dslam, start_time, last_update, is_open, duration, bytes_down, bytes_up,
       CASE WHEN is_open THEN 'none' ELSE coalesce(cause, 'none') END AS termination_cause, records
FROM deciding JOIN merged USING (session_id)
