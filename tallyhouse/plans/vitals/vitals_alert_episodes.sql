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
), moments AS (
    SELECT patient_id, reading_ts, bool_or(alert_level <> 'Normal') AS is_alert,
           bool_or(alert_level = 'Critical') AS is_critical
    FROM graded WHERE patient_id IS NOT NULL AND reading_ts IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY reading_ts)
              - row_number() OVER (PARTITION BY patient_id, is_alert ORDER BY reading_ts) AS island
    FROM moments
)
SELECT patient_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS moment_count,
       CASE WHEN bool_or(is_critical) THEN 'Critical' ELSE 'Warning' END AS worst_level
FROM islands WHERE is_alert
GROUP BY patient_id, island
