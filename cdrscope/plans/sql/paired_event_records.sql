-- Accounting records made from the event log by pairing alternate events.
WITH ev AS (
    SELECT *, date_trunc('second', ts) AS lu,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn,
           lag(date_trunc('second', ts)) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_lu,
           lag(event_id) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_id
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT CAST(lu AS TIMESTAMP) AS last_update,
       CAST(CASE WHEN rn % 2 = 1 THEN lu ELSE prev_lu END AS TIMESTAMP) AS start_time,
       (CASE WHEN user_id % 7 = 0 THEN 'atm-' ELSE 'eth-' END)
           || CAST(CASE WHEN rn % 2 = 1 THEN event_id ELSE prev_id END AS VARCHAR) AS session_id,
       CASE WHEN rn % 2 = 1 THEN 'A' ELSE 'C' END AS state,
       CAST(user_id AS VARCHAR) AS phone,
       CAST(user_id AS VARCHAR) || '@example' AS login,
       2147483648 + CAST(floor(sqrt(user_id % 50)) AS BIGINT)
           * (CASE WHEN user_id % 7 = 0 THEN 65536 ELSE 4096 END) + user_id % 4096 AS nas_port,
       '10.0.0.' || CAST(user_id % 3 AS VARCHAR) AS bras,
       CASE WHEN rn % 2 = 1 THEN 0 ELSE CAST(round(value * 100) AS BIGINT) END AS bytes_down,
       CASE WHEN rn % 2 = 1 THEN 0 ELSE event_id % 1000 END AS bytes_up,
       CASE WHEN rn % 2 = 1 THEN 0 ELSE epoch(lu) - epoch(prev_lu) END AS duration,
       '172.16.' || CAST(user_id // 256 AS VARCHAR) || '.' || CAST(user_id % 256 AS VARCHAR) AS user_ip,
       'server' || CAST(user_id % 6 AS VARCHAR) AS last_server,
       CASE WHEN rn % 2 = 1 THEN 'none' ELSE event_type END AS termination_cause
FROM ev
