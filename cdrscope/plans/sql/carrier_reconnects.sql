-- Sessions that lost their carrier, and how soon their subscribers came back, per element.
WITH deciding AS (
    SELECT session_id, last_update, bras, state, termination_cause,
           bras || '/' || CAST((nas_port & 16777215) >> CASE WHEN contains(session_id, 'atm') THEN 16 ELSE 12 END AS VARCHAR) AS dslam
    FROM acct_records
    QUALIFY row_number() OVER (PARTITION BY session_id
                               ORDER BY last_update DESC, (state <> 'A') DESC, nas_port DESC, bras DESC NULLS LAST,
                                        state DESC, termination_cause DESC NULLS LAST) = 1
),
merged AS (SELECT session_id, max(phone) AS phone, min(start_time) AS start_time FROM acct_records GROUP BY session_id),
waits AS (
    SELECT d.session_id, d.bras, d.dslam, (epoch_us(min(o.start_time)) - epoch_us(d.last_update)) / 1e6 AS wait
    FROM deciding d
    JOIN merged m USING (session_id)
    LEFT JOIN merged o ON o.phone = m.phone AND o.session_id <> d.session_id AND o.start_time >= d.last_update
    WHERE d.state = 'C' AND regexp_replace(d.termination_cause, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'Lost-Carrier'
    GROUP BY d.session_id, d.bras, d.dslam, d.last_update
)
SELECT bras, dslam, count(*) AS losses, count(wait) AS reconnected, CAST(median(wait) AS DOUBLE) AS median_seconds,
       CAST(max(wait) AS DOUBLE) AS longest_seconds
FROM waits GROUP BY bras, dslam
