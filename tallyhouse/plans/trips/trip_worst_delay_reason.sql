WITH trips AS (
    SELECT *, greatest(floor(epoch(actual_ts)) - floor(epoch(promised_ts)), 0) AS delay_seconds
    FROM delivery_trips
), worst AS (
    SELECT delay_reason, avg(delay_seconds) AS mean_seconds
    FROM trips WHERE delay_reason IS NOT NULL
    GROUP BY delay_reason ORDER BY mean_seconds DESC, delay_reason LIMIT 1
)
SELECT coalesce(max(delay_reason), '') AS delay_reason, coalesce(max(mean_seconds), 0) / 3600 AS avg_delay_hours
FROM worst
