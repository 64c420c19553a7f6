WITH cases AS (
    SELECT *, try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') AS arrived,
           try_strptime(doctor_start_time, '%Y-%m-%d %H:%M:%S') AS seen
    FROM patients
), moments AS (
    SELECT department, arrived, count(*) AS arrivals
    FROM cases WHERE arrived IS NOT NULL AND seen IS NOT NULL GROUP BY ALL
), queues AS (
    SELECT m.department, m.arrived, m.arrivals, count(c.arrived) AS waiting
    FROM moments m
    LEFT JOIN cases c ON c.department IS NOT DISTINCT FROM m.department AND c.arrived <= m.arrived AND m.arrived < c.seen
    GROUP BY ALL
)
SELECT department, CAST(arrived AS DATE) AS arrival_date, CAST(sum(arrivals) AS BIGINT) AS arrival_count,
       max(waiting) AS peak_waiting
FROM queues GROUP BY ALL
