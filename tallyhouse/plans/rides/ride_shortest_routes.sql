WITH RECURSIVE legs AS (
    SELECT source, destination, min(distance) AS km, count(*) AS ride_count
    FROM rides WHERE source <> destination AND distance > 0 GROUP BY ALL
), busiest AS (
    SELECT source AS origin FROM legs GROUP BY source ORDER BY sum(ride_count) DESC, source LIMIT 1
), routes (place, route_km) USING KEY (place) AS (
    SELECT origin, CAST(0 AS DOUBLE) FROM busiest
    UNION ALL
    SELECT destination, min(r.route_km + km)
    FROM routes r JOIN legs ON source = r.place LEFT JOIN recurring.routes known ON known.place = destination
    WHERE known.place IS NULL OR r.route_km + km < known.route_km
    GROUP BY destination
)
SELECT place, (FROM busiest) AS origin, route_km FROM routes
