WITH cases AS (
    SELECT *, try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') AS arrived,
           try_strptime(doctor_start_time, '%Y-%m-%d %H:%M:%S') AS seen
    FROM patients
), waits AS (
    SELECT *, greatest(epoch(seen) - epoch(arrived), 0) / 60 AS wait_minutes
    FROM cases WHERE arrived IS NOT NULL AND seen IS NOT NULL
)
SELECT case_id, department, priority, status, wait_minutes
FROM waits WHERE priority IN ('Critical', 'High')
