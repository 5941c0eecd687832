-- Stored sigma events within the retention, listed per element.
WITH stored_events AS (
    SELECT DISTINCT ON (bras, dslam, time_millis) bras, dslam, time_millis, sigma
    FROM element_scores
    WHERE abs(sigma) > 1.3
)
SELECT bras, dslam,
       list({'time_millis': time_millis, 'sigma': sigma} ORDER BY time_millis) AS events
FROM stored_events
WHERE time_millis >= (SELECT max(time_millis) FROM element_scores) - 86400000
GROUP BY bras, dslam
