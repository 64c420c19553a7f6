WITH typed AS (
    SELECT observation_id, patient_id,
           make_timestamp(epoch_us(try_cast(trim(reading_ts) AS TIMESTAMPTZ))) AS reading_ts,
           CASE WHEN regexp_full_match(systolic, ' *[+-]?[0-9]+ *') THEN try_cast(systolic AS INTEGER) END AS systolic,
           CASE WHEN regexp_full_match(heart_rate, ' *[+-]?[0-9]+ *') THEN try_cast(heart_rate AS INTEGER) END AS heart_rate,
           device_status
    FROM vital_observations
), graded AS (
    SELECT *, CASE WHEN systolic >= 180 OR heart_rate >= 130 THEN 'Critical'
                   WHEN systolic >= 140 OR heart_rate >= 100 THEN 'Warning' ELSE 'Normal' END AS alert_level
    FROM typed
), cases AS (
    SELECT patient_id, priority, try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') AS arrived, count(*) AS copies
    FROM patients GROUP BY ALL
), worst AS (
    SELECT c.patient_id, priority, arrived, copies,
           CASE WHEN bool_or(alert_level = 'Critical') THEN 'Critical'
                WHEN bool_or(alert_level = 'Warning') THEN 'Warning'
                WHEN bool_or(alert_level = 'Normal') THEN 'Normal' ELSE 'Unmonitored' END AS worst_level
    FROM cases c
    LEFT JOIN graded g ON g.patient_id = c.patient_id AND reading_ts >= arrived AND reading_ts < arrived + INTERVAL 6 HOUR
    WHERE arrived IS NOT NULL
    GROUP BY ALL
)
SELECT priority, worst_level, CAST(sum(copies) AS BIGINT) AS case_count
FROM worst GROUP BY ALL
