-- Sigma event log of the records in the record-file lines.
WITH parsed AS (
    SELECT file_name, line_no, line, f, raw_cause,
           CASE WHEN len(f) <> 14 THEN 'field_count'
                WHEN NOT (regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL)
                     THEN 'bad_number'
                WHEN coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y/%m/%d %H:%M:%S')) IS NULL
                  OR coalesce(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), try_strptime(f[2], '%Y/%m/%d %H:%M:%S')) IS NULL
                     THEN 'bad_timestamp'
           END AS reject_reason
    FROM (SELECT file_name, line_no, line,
                 list_transform(string_split(coalesce(line, ''), ','),
                                lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f,
                 string_split(coalesce(line, ''), ',')[14] AS raw_cause
          FROM cdr_lines)
),
file_records AS (
    SELECT CAST(coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y/%m/%d %H:%M:%S')) AS TIMESTAMP) AS last_update,
           CAST(coalesce(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), try_strptime(f[2], '%Y/%m/%d %H:%M:%S')) AS TIMESTAMP) AS start_time,
           f[3] AS session_id, f[4] AS state, f[5] AS phone, f[6] AS login,
           CAST(f[7] AS BIGINT) AS nas_port, f[8] AS bras,
           CAST(f[9] AS BIGINT) AS bytes_down, CAST(f[10] AS BIGINT) AS bytes_up,
           CAST(f[11] AS BIGINT) AS duration, f[12] AS user_ip, f[13] AS last_server,
           CASE WHEN length(raw_cause) = 0 THEN 'none' ELSE f[14] END AS termination_cause,
           file_name, line_no
    FROM parsed
    WHERE reject_reason IS NULL
),
enriched AS (
    SELECT *,
           bras || '/' || CAST(slot AS VARCHAR) AS dslam,
           (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis
    FROM (SELECT *,
                 CASE WHEN coalesce(contains(session_id, 'atm'), false)
                      THEN (nas_port & 16777215) >> 16
                      ELSE (nas_port & 16777215) >> 12 END AS slot
          FROM file_records)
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
),
events AS (SELECT bras, dslam, time_millis, sigma, sq_num, sq_den FROM scored
            WHERE sq_den <> 0 AND 100 * sq_num > 169 * sq_den)
SELECT bras, dslam,
       list({'time_millis': time_millis, 'sigma': sigma} ORDER BY time_millis) AS events
FROM events
WHERE time_millis >= (SELECT max(time_millis) FROM counters) - 86400000
GROUP BY bras, dslam
