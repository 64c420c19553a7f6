WITH names(table_name) AS (
    VALUES ('ad_impressions'), ('bioreactor_runs'), ('delivery_trips'), ('merchants'), ('patients'), ('rides'),
           ('settlements'), ('vaccine_batches'), ('vital_observations')
), all_rows(table_name, id, content) AS (
    SELECT 'ad_impressions', impression_id::VARCHAR, to_json(t) FROM ad_impressions t
    UNION ALL SELECT 'bioreactor_runs', run_id::VARCHAR, to_json(t) FROM bioreactor_runs t
    UNION ALL SELECT 'delivery_trips', trip_id::VARCHAR, to_json(t) FROM delivery_trips t
    UNION ALL SELECT 'merchants', merchant_id::VARCHAR, to_json(t) FROM merchants t
    UNION ALL SELECT 'patients', case_id::VARCHAR, to_json(t) FROM patients t
    UNION ALL SELECT 'rides', rideid::VARCHAR, to_json(t) FROM rides t
    UNION ALL SELECT 'settlements', settlement_id::VARCHAR, to_json(t) FROM settlements t
    UNION ALL SELECT 'vaccine_batches', batch_id::VARCHAR, to_json(t) FROM vaccine_batches t
    UNION ALL SELECT 'vital_observations', observation_id::VARCHAR, to_json(t) FROM vital_observations t
), per_id AS (
    SELECT table_name, id, count(*) AS copies, count(DISTINCT content) AS versions FROM all_rows GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(copies - versions), 0)::BIGINT AS surplus_copies,
       count(id) FILTER (versions > 1) AS conflicting_keys
FROM names LEFT JOIN per_id USING (table_name)
GROUP BY table_name
