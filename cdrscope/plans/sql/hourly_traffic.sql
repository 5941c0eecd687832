-- Growth of each session's octet counters, per element and hour.
WITH growth AS (
    SELECT (epoch_us(last_update) // 3600000000 + 1) * 3600000 AS time_millis, bras,
           bras || '/' || CAST((nas_port & 16777215) >> CASE WHEN contains(session_id, 'atm') THEN 16 ELSE 12 END AS VARCHAR) AS dslam,
           greatest(bytes_down - greatest(0, coalesce(max(bytes_down) OVER earlier, 0)), 0) AS down,
           greatest(bytes_up - greatest(0, coalesce(max(bytes_up) OVER earlier, 0)), 0) AS up
    FROM acct_records
    WINDOW earlier AS (PARTITION BY session_id ORDER BY last_update, state <> 'A', nas_port, bras
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT time_millis, bras, dslam, CAST(sum(down) AS BIGINT) AS bytes_down, CAST(sum(up) AS BIGINT) AS bytes_up
FROM growth GROUP BY time_millis, bras, dslam
