WITH riskiest AS (
    SELECT city, avg(risk_score) AS average_risk
    FROM merchants WHERE city IS NOT NULL AND risk_score IS NOT NULL
    GROUP BY city ORDER BY average_risk DESC, city LIMIT 1
)
SELECT coalesce(max(city), '') AS city, coalesce(max(average_risk), 0) AS average_risk
FROM riskiest
