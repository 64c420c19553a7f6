WITH paid AS (
    SELECT settlement_id, merchant_id, make_timestamp(epoch_us(try_cast(trim(settlement_ts) AS TIMESTAMPTZ))) AS settlement_ts,
           gross_amount
    FROM settlements
    WHERE settlement_status = 'SUCCESS' AND merchant_id IS NOT NULL AND gross_amount > 0 AND isfinite(gross_amount)
)
SELECT *, count(*) OVER history AS history_count, avg(gross_amount) OVER history AS usual_amount
FROM paid WHERE settlement_ts IS NOT NULL
WINDOW history AS (
    PARTITION BY merchant_id ORDER BY settlement_ts RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_count >= 5 AND round(gross_amount / usual_amount, 6) > 10
