WITH trips AS (
    SELECT *, greatest(floor(epoch(actual_ts)) - floor(epoch(promised_ts)), 0) AS delay_seconds
    FROM delivery_trips
), cards AS (
    SELECT CAST(date_trunc('month', promised_ts) AS DATE) AS trip_month, partner, count(*) AS trip_count,
           100 * count(*) FILTER (delay_seconds = 0) / count(*) AS on_time_pct,
           avg(delay_seconds) / 3600 AS avg_delay_hours
    FROM trips
    WHERE status = 'Completed' AND partner IS NOT NULL AND promised_ts IS NOT NULL AND actual_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY trip_month ORDER BY on_time_pct DESC) AS INTEGER) AS partner_rank
FROM cards
