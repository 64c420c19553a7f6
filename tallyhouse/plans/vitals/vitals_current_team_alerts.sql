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
), newest AS (
    SELECT * FROM graded
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY reading_ts DESC NULLS LAST, observation_id DESC NULLS LAST, systolic DESC NULLS LAST,
                 heart_rate DESC NULLS LAST, device_status DESC NULLS LAST) = 1
)
SELECT care_team, count(DISTINCT n.patient_id) AS patient_count,
       count(DISTINCT n.patient_id) FILTER (alert_level = 'Critical') AS critical_count,
       count(DISTINCT n.patient_id) FILTER (alert_level = 'Warning') AS warning_count
FROM patients p LEFT JOIN newest n ON n.patient_id = p.patient_id
GROUP BY care_team
