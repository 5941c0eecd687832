-- Buckets in which more than ten sessions of a BRAS lost their carrier and half came back.
WITH lost AS (
    SELECT DISTINCT (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis, bras, session_id, phone
    FROM acct_records
    WHERE state = 'C' AND regexp_replace(termination_cause, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'Lost-Carrier'
),
back AS (
    SELECT DISTINCT l.time_millis, l.bras, l.session_id
    FROM lost l JOIN acct_records a ON a.bras = l.bras AND a.phone = l.phone
    WHERE a.state = 'A' AND a.session_id <> l.session_id
      AND epoch_us(a.start_time) >= (l.time_millis - 120000) * 1000
      AND epoch_us(a.start_time) < (l.time_millis + 300000) * 1000
)
SELECT l.time_millis, l.bras, count(DISTINCT l.session_id) AS dropped, count(DISTINCT b.session_id) AS restarted
FROM lost l LEFT JOIN back b USING (time_millis, bras, session_id)
GROUP BY l.time_millis, l.bras
HAVING count(DISTINCT l.session_id) > 10 AND 2 * count(DISTINCT b.session_id) >= count(DISTINCT l.session_id)
