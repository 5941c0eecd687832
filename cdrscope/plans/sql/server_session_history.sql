-- Open sessions per accounting server at the end of every bucket.
WITH bucketed AS (
    SELECT *, (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis FROM acct_records
),
spans AS (
    SELECT time_millis, last_server, state,
           lead(time_millis) OVER (PARTITION BY session_id ORDER BY time_millis) AS next_bucket
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY session_id, time_millis
                 ORDER BY last_update DESC, (state <> 'A') DESC, nas_port DESC, bras DESC,
                          last_server DESC NULLS LAST) AS place
          FROM bucketed)
    WHERE place = 1
),
ends AS (
    SELECT unnest(generate_series(min(time_millis), max(time_millis), 120000)) AS e FROM bucketed
)
SELECT e AS time_millis, last_server, count(*) AS sessions
FROM spans JOIN ends ON e >= time_millis AND (next_bucket IS NULL OR e < next_bucket)
WHERE state = 'A'
GROUP BY e, last_server
