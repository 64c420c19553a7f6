SELECT merchant_id, trim(email, ' ') AS email,
       CASE WHEN email IS NULL THEN 'missing'
            WHEN trim(email, ' ') = '' THEN 'blank'
            WHEN regexp_full_match(trim(email, ' '), '[^\r\n]+@[^\r\n]+\.[^\r\n]+') THEN 'valid'
            WHEN contains(email, '@') THEN 'lenient_only'
            ELSE 'invalid' END AS verdict
FROM merchants
