WITH readings AS (
    SELECT row_number() OVER () AS reading, observation_id, patient_id,
           make_timestamp(epoch_us(try_cast(trim(reading_ts) AS TIMESTAMPTZ))) AS reading_ts
    FROM vital_observations
), cases AS (
    SELECT patient_id, case_id, care_team, try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') AS arrival_ts FROM patients
)
SELECT observation_id, r.patient_id, reading_ts, case_id, care_team, arrival_ts
FROM readings r LEFT JOIN cases c ON r.patient_id = c.patient_id AND arrival_ts <= reading_ts
QUALIFY row_number() OVER (PARTITION BY reading ORDER BY arrival_ts DESC, case_id DESC NULLS LAST, care_team DESC NULLS LAST) = 1
