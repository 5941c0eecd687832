-- Records per BRAS that arrive after their bucket was closed, for four latenesses.
WITH arrived AS (
    SELECT bras, epoch_us(arrived_at) // 120000000 AS batch, epoch_us(last_update) AS event_time
    FROM acct_records
),
horizons AS (
    SELECT batch, max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM (SELECT batch, max(event_time) AS latest FROM arrived GROUP BY batch)
)
SELECT bras, CAST(lateness AS BIGINT) AS lateness_seconds, count(*) AS records,
       count(*) FILTER (WHERE (event_time // 120000000 + 1) * 120000000 <= horizon - lateness * 1000000) AS dropped
FROM arrived JOIN horizons USING (batch), (VALUES (600::BIGINT), (3600), (21600), (46800)) AS allowed(lateness)
GROUP BY bras, lateness
