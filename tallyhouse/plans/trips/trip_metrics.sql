SELECT trip_id, partner, status, distance_km,
       greatest(floor(epoch(actual_ts)) - floor(epoch(promised_ts)), 0) / 3600 AS delay_hours,
       greatest(floor(epoch(actual_ts)) - floor(epoch(dispatch_ts)), 0) / 3600 AS trip_hours,
       CASE WHEN trip_hours > 0 THEN distance_km / trip_hours ELSE 0 END AS avg_speed_kmph
FROM delivery_trips
