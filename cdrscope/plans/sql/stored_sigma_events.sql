-- Stored scores beyond 1.3 deviations.
WITH stored_events AS (
    SELECT DISTINCT ON (bras, dslam, time_millis) bras, dslam, time_millis, sigma
    FROM element_scores
    WHERE abs(sigma) > 1.3
)
SELECT * FROM stored_events
