SELECT customerid, count(rideid) AS number_rides
FROM rides GROUP BY customerid HAVING number_rides >= 5
