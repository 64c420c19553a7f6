WITH trips AS (
    FROM delivery_trips WHERE status = 'Completed' AND partner IS NOT NULL AND distance_km > 0 AND fare_amount > 0
), tariffs AS (
    SELECT partner, regr_intercept(fare_amount, distance_km) AS base_fare,
           regr_slope(fare_amount, distance_km) AS fare_per_km
    FROM trips GROUP BY partner HAVING count(DISTINCT distance_km) > 1
)
SELECT partner, count(*) AS trip_count, base_fare, fare_per_km,
       sqrt(avg(pow(fare_amount - base_fare - fare_per_km * distance_km, 2))) AS fare_rmse
FROM trips LEFT JOIN tariffs USING (partner)
GROUP BY partner, base_fare, fare_per_km
