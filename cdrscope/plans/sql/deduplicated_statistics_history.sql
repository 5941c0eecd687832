-- Stored history with one row per (time_millis, bras, dslam).
SELECT DISTINCT ON (time_millis, bras, dslam) * FROM stats_history
