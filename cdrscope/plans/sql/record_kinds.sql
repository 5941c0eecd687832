-- Each record labelled by state and duration.
SELECT last_update, session_id, state, duration,
       CASE WHEN state = 'A' THEN 'start'
            WHEN state = 'C' AND duration < 5 THEN 'short_stop'
            WHEN state = 'C' THEN 'long_stop'
            ELSE 'other' END AS kind
FROM acct_records
