-- Open sessions whose subscriber has started another session since.
WITH deciding AS (
    SELECT session_id, last_update, bras, state,
           bras || '/' || CAST((nas_port & 16777215) >> CASE WHEN contains(session_id, 'atm') THEN 16 ELSE 12 END AS VARCHAR) AS dslam
    FROM acct_records
    QUALIFY row_number() OVER (PARTITION BY session_id
                               ORDER BY last_update DESC, (state <> 'A') DESC, nas_port DESC, bras DESC NULLS LAST) = 1
),
merged AS (SELECT session_id, max(phone) AS phone, min(start_time) AS start_time FROM acct_records GROUP BY session_id)
SELECT d.session_id, m.phone, d.bras, d.dslam, d.last_update, min(o.start_time) AS replaced_at
FROM deciding d
JOIN merged m USING (session_id)
JOIN merged o ON o.phone = m.phone AND o.session_id <> d.session_id AND o.start_time > d.last_update
WHERE d.state = 'A'
GROUP BY ALL
