WITH totals AS (
    SELECT merchant_id, concat_ws(' - ', merchant_name, coalesce(city, 'Unknown')) AS merchant_label,
           round(sum(gross_amount - fee_amount), 2) AS total_net_amount, count(settlement_id) AS settlement_count
    FROM settlements JOIN merchants USING (merchant_id)
    WHERE settlement_status = 'SUCCESS'
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (ORDER BY total_net_amount DESC NULLS LAST) AS INTEGER) AS settlement_rank
FROM totals
