SELECT merchant_id, merchant_name, city, risk_score, trim(email, ' ') AS email, kyc_status,
       CAST(try_strptime(trim(onboarding_date), '%Y-%m-%d') AS DATE) AS onboarding_date
FROM merchants
WHERE regexp_full_match(trim(email, ' '), '[^\r\n]+@[^\r\n]+\.[^\r\n]+')
  AND risk_score BETWEEN 40 AND 90 AND kyc_status IN ('PENDING', 'REVIEW')
