WITH delays AS (
    SELECT delay_reason,
           CASE WHEN actual_ts < promised_ts THEN 0 ELSE floor(epoch(actual_ts)) - floor(epoch(promised_ts)) END AS late
    FROM delivery_trips
)
SELECT delay_reason, avg(late) / 3600 AS avg_delay
FROM delays GROUP BY delay_reason ORDER BY avg(late) DESC NULLS LAST, delay_reason NULLS FIRST LIMIT 1
