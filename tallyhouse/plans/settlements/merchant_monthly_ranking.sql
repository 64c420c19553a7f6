WITH paid AS (
    SELECT merchant_id, gross_amount - fee_amount AS net_amount,
           make_timestamp(epoch_us(try_cast(trim(settlement_ts) AS TIMESTAMPTZ))) AS paid_at
    FROM settlements WHERE settlement_status = 'SUCCESS'
), totals AS (
    SELECT CAST(date_trunc('month', paid_at) AS DATE) AS settlement_month, merchant_id,
           round(sum(net_amount), 2) AS total_net_amount
    FROM paid WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY settlement_month ORDER BY total_net_amount DESC) AS INTEGER) AS settlement_rank
    FROM totals
)
SELECT r.*, p.settlement_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.merchant_id = r.merchant_id AND p.settlement_month + INTERVAL 1 MONTH = r.settlement_month
