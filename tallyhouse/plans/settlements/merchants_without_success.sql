SELECT merchant_id, merchant_name, city, risk_score
FROM merchants m
WHERE NOT EXISTS (FROM settlements s WHERE s.merchant_id = m.merchant_id AND settlement_status = 'SUCCESS')
