WITH cards AS (
    SELECT r.reactor_id, coalesce(facility, 'Unknown') AS facility, count(b.reactor_id) AS run_count,
           count(*) FILTER (run_status = 'COMPLETED') AS completed_count,
           avg(output_mass / nullif(input_mass, 0) * 100) FILTER (run_status = 'COMPLETED') AS avg_yield_pct
    FROM reactors r LEFT JOIN bioreactor_runs b ON b.reactor_id = r.reactor_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN avg_yield_pct IS NOT NULL THEN CAST(dense_rank() OVER by_yield AS INTEGER) END AS facility_rank
FROM cards
WINDOW by_yield AS (PARTITION BY facility ORDER BY round(avg_yield_pct, 6) DESC NULLS LAST)
