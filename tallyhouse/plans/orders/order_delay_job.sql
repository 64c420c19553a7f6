WITH delays AS (
    SELECT partner, delay_reason,
           CASE WHEN actual_ts < promised_ts THEN 0 ELSE floor(epoch(actual_ts)) - floor(epoch(promised_ts)) END AS late
    FROM delivery_trips
), worst_partner AS (
    SELECT partner, sum(late) / 3600 AS total_delay
    FROM delays GROUP BY partner ORDER BY sum(late) DESC NULLS LAST, partner NULLS FIRST LIMIT 1
), worst_reason AS (
    SELECT delay_reason, avg(late) / 3600 AS avg_delay
    FROM delays GROUP BY delay_reason ORDER BY avg(late) DESC NULLS LAST, delay_reason NULLS FIRST LIMIT 1
)
SELECT * FROM worst_partner POSITIONAL JOIN worst_reason
