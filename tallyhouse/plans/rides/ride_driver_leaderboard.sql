WITH loyal AS (
    SELECT customerid, true AS is_loyal FROM rides GROUP BY customerid HAVING count(rideid) >= 5
), totals AS (
    SELECT driverid, count(*) AS ride_count, count(is_loyal) AS loyal_ride_count,
           round(coalesce(sum(earnings), 0), 2) AS total_earnings,
           coalesce(sum(earnings * CASE WHEN is_loyal THEN 0.10 ELSE 0.07 END), 0) AS discount_amount
    FROM rides LEFT JOIN loyal USING (customerid)
    WHERE driverid IS NOT NULL GROUP BY driverid
)
SELECT *, CAST(rank() OVER (ORDER BY total_earnings DESC) AS INTEGER) AS earnings_rank
FROM totals
