SELECT trip_id AS order_id, partner, promised_ts AS expected_delivery, actual_ts AS actual_delivery, delay_reason,
       (floor(epoch(actual_ts)) - floor(epoch(promised_ts))) / 3600 AS delay_hours, greatest(-delay_hours, 0) AS delay
FROM delivery_trips WHERE delay_hours > 1
