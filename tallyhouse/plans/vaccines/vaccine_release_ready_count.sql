SELECT count(*) AS ready_count
FROM vaccine_batches WHERE release_status = 'RELEASED' AND potency_pct IS NOT NULL
