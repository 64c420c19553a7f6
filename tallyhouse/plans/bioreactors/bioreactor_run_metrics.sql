WITH runs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(try_cast(trim(start_ts) AS TIMESTAMPTZ))) AS start_ts,
                      make_timestamp(epoch_us(try_cast(trim(end_ts) AS TIMESTAMPTZ))) AS end_ts)
    FROM bioreactor_runs
)
SELECT run_id, reactor_id, process_type, run_status,
       CASE WHEN end_ts < start_ts THEN 0 ELSE floor(epoch(end_ts)) - floor(epoch(start_ts)) END / 60 AS duration_minutes,
       output_mass / nullif(input_mass, 0) * 100 AS yield_pct, coalesce(facility, 'Unknown') AS facility,
       concat_ws(' - ', reactor_name, coalesce(facility, 'Unknown')) AS reactor_label
FROM runs JOIN reactors USING (reactor_id)
