SELECT min(risk_score) AS min_score, max(risk_score) AS max_score, avg(risk_score) AS avg_score,
       count(risk_score) AS total_customers
FROM merchants
