WITH open_reviews AS (
    SELECT merchant_id, max(risk_score) AS risk_score
    FROM merchants
    WHERE merchant_id IS NOT NULL AND kyc_status IN ('PENDING', 'REVIEW') AND risk_score BETWEEN 40 AND 90
    GROUP BY merchant_id
)
SELECT o.merchant_id, risk_score, count(s.merchant_id) AS settlement_count,
       coalesce(round(sum(gross_amount - fee_amount), 2), 0) AS total_net_amount
FROM open_reviews o LEFT JOIN settlements s ON s.merchant_id = o.merchant_id AND settlement_status = 'SUCCESS'
GROUP BY ALL
