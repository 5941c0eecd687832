-- Stored sigma events with bursts merged.
WITH RECURSIVE stored_events AS (
    SELECT DISTINCT ON (bras, dslam, time_millis) bras, dslam, time_millis, sigma
    FROM element_scores
    WHERE abs(sigma) > 1.3
),
ordered AS (
    SELECT bras, dslam, time_millis, sigma,
           row_number() OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS rn
    FROM stored_events
),
walk AS (
    SELECT bras, dslam, rn, [{'t': time_millis, 's': sigma}] AS kept
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT w.bras, w.dslam, o.rn,
           CASE WHEN o.time_millis - w.kept[len(w.kept)].t < 396000
                 AND abs(o.sigma) > abs(w.kept[len(w.kept)].s)
                THEN list_append(w.kept[1:len(w.kept) - 1], {'t': o.time_millis, 's': o.sigma})
                ELSE list_append(w.kept, {'t': o.time_millis, 's': o.sigma}) END
    FROM walk w JOIN ordered o ON o.bras = w.bras AND o.dslam = w.dslam AND o.rn = w.rn + 1
),
final AS (
    SELECT bras, dslam, unnest(kept) AS e
    FROM (SELECT *, row_number() OVER (PARTITION BY bras, dslam ORDER BY rn DESC) AS last FROM walk)
    WHERE last = 1
),
debounced AS (SELECT bras, dslam, e.t AS time_millis, e.s AS sigma FROM final)
SELECT * FROM debounced
