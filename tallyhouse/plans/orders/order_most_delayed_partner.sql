WITH delays AS (
    SELECT partner,
           CASE WHEN actual_ts < promised_ts THEN 0 ELSE floor(epoch(actual_ts)) - floor(epoch(promised_ts)) END AS late
    FROM delivery_trips
)
SELECT partner, sum(late) / 3600 AS total_delay
FROM delays GROUP BY partner ORDER BY sum(late) DESC NULLS LAST, partner NULLS FIRST LIMIT 1
