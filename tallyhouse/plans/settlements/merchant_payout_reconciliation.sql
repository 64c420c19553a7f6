WITH marked AS (
    SELECT merchant_id, settlement_status, gross_amount - fee_amount AS net_amount,
           settlement_id IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY settlement_id
               ORDER BY try_cast(trim(settlement_ts) AS TIMESTAMPTZ) DESC NULLS LAST,
                        settlement_status IS DISTINCT FROM 'PENDING' DESC, settlement_status DESC NULLS LAST,
                        merchant_id DESC NULLS LAST, gross_amount DESC NULLS LAST, fee_amount DESC NULLS LAST
           ) AS is_current
    FROM settlements
)
SELECT merchant_id,
       round(coalesce(sum(net_amount), 0), 2) AS reported_amount,
       round(coalesce(sum(net_amount) FILTER (is_current), 0), 2) AS confirmed_amount,
       round(reported_amount - confirmed_amount, 2) AS difference
FROM marked
WHERE settlement_status = 'SUCCESS' AND merchant_id IS NOT NULL
GROUP BY merchant_id
