SELECT driverid, round(sum(earnings), 2) AS total_earnings
FROM rides GROUP BY driverid
ORDER BY total_earnings DESC NULLS LAST, driverid NULLS FIRST LIMIT 3
