-- Scores and open sessions as the anomaly job stores them.
SELECT 'scores' AS snapshot, time_millis, bras, dslam, cdr_rate, mean, stdev, sigma, CAST(NULL AS BIGINT) AS sessions
FROM (
    -- Rate, rolling baseline and sigma per element and bucket.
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
    counters AS (
        SELECT time_millis, bras, dslam,
               count(*) AS total,
               count(*) FILTER (WHERE state = 'A') AS starts,
               count(*) FILTER (WHERE state = 'C' AND duration < 5) AS short_stops,
               count(*) FILTER (WHERE state = 'C' AND duration >= 5) AS long_stops
        FROM enriched
        GROUP BY time_millis, bras, dslam
    ),
    bounds AS (SELECT max(time_millis) AS last_bucket FROM counters),
    targets AS (
        SELECT DISTINCT c.bras, c.dslam, c.time_millis + k * 120000 AS target
        FROM counters c, range(3) t(k), bounds
        WHERE c.time_millis + k * 120000 <= bounds.last_bucket
    ),
    scores AS (
        SELECT t.bras, t.dslam, t.target AS time_millis,
               coalesce(max(c.total) FILTER (WHERE c.time_millis = t.target), 0) / 120.0 AS cdr_rate_dec,
               avg(CAST(c.total AS DOUBLE) / 120) AS mean,
               stddev_pop(CAST(c.total AS DOUBLE) / 120) AS stdev,
               CAST(count(*) AS HUGEINT) AS n, CAST(sum(c.total) AS HUGEINT) AS s1,
               CAST(sum(c.total * c.total) AS HUGEINT) AS s2,
               CAST(coalesce(max(c.total) FILTER (WHERE c.time_millis = t.target), 0) AS HUGEINT) AS cur
        FROM targets t
        JOIN counters c
          ON c.bras = t.bras AND c.dslam = t.dslam
         AND c.time_millis BETWEEN t.target - 240000 AND t.target
        GROUP BY t.bras, t.dslam, t.target
    ),
    scored AS (
        SELECT bras, dslam, time_millis, CAST(cdr_rate_dec AS DOUBLE) AS cdr_rate, mean, stdev,
               CASE WHEN stdev = 0 THEN 0.0 ELSE (CAST(cdr_rate_dec AS DOUBLE) - mean) / stdev END AS sigma,
               -- sigma^2 as an exact fraction of integers
               (n * cur - s1) * (n * cur - s1) AS sq_num, n * s2 - s1 * s1 AS sq_den
        FROM scores
    )
    SELECT bras, dslam, time_millis, cdr_rate, mean, stdev, sigma FROM scored
)
UNION ALL
SELECT 'sessions', time_millis, bras, dslam, NULL, NULL, NULL, NULL, sessions
FROM (
    -- Open sessions per element at the end of the data.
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
    SELECT (SELECT max(time_millis) FROM enriched) AS time_millis, bras, dslam, count(*) AS sessions
    FROM open_sessions GROUP BY bras, dslam
)
