WITH runs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(try_cast(trim(start_ts) AS TIMESTAMPTZ))) AS start_ts,
                      make_timestamp(epoch_us(try_cast(trim(end_ts) AS TIMESTAMPTZ))) AS end_ts)
    FROM bioreactor_runs
), sequenced AS (
    SELECT run_id, reactor_id, start_ts, end_ts,
           max(end_ts) OVER (
               PARTITION BY reactor_id ORDER BY epoch_us(start_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_end_ts
    FROM runs WHERE reactor_id IS NOT NULL AND end_ts >= start_ts
)
SELECT *, CASE WHEN previous_end_ts > start_ts THEN 0
               ELSE floor(epoch(start_ts)) - floor(epoch(previous_end_ts)) END / 60 AS idle_minutes,
       coalesce(previous_end_ts > start_ts, false) AS is_overlap
FROM sequenced
