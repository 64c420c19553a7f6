WITH cases AS (
    SELECT *, try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') AS arrived,
           try_strptime(doctor_start_time, '%Y-%m-%d %H:%M:%S') AS seen
    FROM patients
), waits AS (
    SELECT *, greatest(epoch(seen) - epoch(arrived), 0) / 60 AS wait_minutes
    FROM cases WHERE arrived IS NOT NULL AND seen IS NOT NULL
), targets (priority, target_minutes) AS (
    VALUES ('Critical', 10), ('High', 30), ('Medium', 60), ('Low', 120)
)
SELECT department, priority, target_minutes, count(*) AS case_count,
       count(*) FILTER (wait_minutes > target_minutes) AS breach_count
FROM waits JOIN targets USING (priority)
GROUP BY ALL
