-- Sigma events with bursts merged, within the retention, per element.
WITH RECURSIVE enriched AS (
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
),
events AS (SELECT bras, dslam, time_millis, sigma, sq_num, sq_den FROM scored
            WHERE sq_den <> 0 AND 100 * sq_num > 169 * sq_den),
ordered AS (
    SELECT bras, dslam, time_millis, sigma, sq_num, sq_den,
           row_number() OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS rn
    FROM events
),
walk AS (
    SELECT bras, dslam, rn, [{'t': time_millis, 's': sigma, 'num': sq_num, 'den': sq_den}] AS kept
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT w.bras, w.dslam, o.rn,
           CASE WHEN o.time_millis - w.kept[len(w.kept)].t < 396000
                 AND o.sq_num * w.kept[len(w.kept)].den > w.kept[len(w.kept)].num * o.sq_den
                THEN list_append(w.kept[1:len(w.kept) - 1], {'t': o.time_millis, 's': o.sigma, 'num': o.sq_num, 'den': o.sq_den})
                ELSE list_append(w.kept, {'t': o.time_millis, 's': o.sigma, 'num': o.sq_num, 'den': o.sq_den}) END
    FROM walk w JOIN ordered o ON o.bras = w.bras AND o.dslam = w.dslam AND o.rn = w.rn + 1
),
final AS (
    SELECT bras, dslam, unnest(kept) AS e
    FROM (SELECT *, row_number() OVER (PARTITION BY bras, dslam ORDER BY rn DESC) AS last FROM walk)
    WHERE last = 1
),
debounced AS (SELECT bras, dslam, e.t AS time_millis, e.s AS sigma FROM final)
SELECT bras, dslam,
       list({'time_millis': time_millis, 'sigma': sigma} ORDER BY time_millis) AS events
FROM debounced
WHERE time_millis >= (SELECT max(time_millis) FROM counters) - 86400000
GROUP BY bras, dslam
