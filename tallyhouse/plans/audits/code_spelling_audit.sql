WITH codes(table_name, column_name, code) AS (
    VALUES ('ad_impressions', 'delivery_status', 'DELIVERED'), ('ad_impressions', 'clicked', 'Y'),
           ('bioreactor_runs', 'run_status', 'COMPLETED'), ('delivery_trips', 'status', 'Completed'),
           ('merchants', 'kyc_status', 'PENDING'), ('merchants', 'kyc_status', 'REVIEW'),
           ('music_tracks', 'status', 'Published'), ('patients', 'priority', 'Critical'),
           ('patients', 'priority', 'High'), ('patients', 'status', 'ACTIVE'),
           ('settlements', 'settlement_status', 'SUCCESS'), ('settlements', 'settlement_status', 'PENDING'),
           ('vaccine_batches', 'release_status', 'RELEASED')
), cells(table_name, column_name, text) AS (
    SELECT 'ad_impressions', 'delivery_status', delivery_status FROM ad_impressions
    UNION ALL SELECT 'ad_impressions', 'clicked', clicked FROM ad_impressions
    UNION ALL SELECT 'bioreactor_runs', 'run_status', run_status FROM bioreactor_runs
    UNION ALL SELECT 'delivery_trips', 'status', status FROM delivery_trips
    UNION ALL SELECT 'merchants', 'kyc_status', kyc_status FROM merchants
    UNION ALL SELECT 'music_tracks', 'status', status FROM music_tracks
    UNION ALL SELECT 'patients', 'priority', priority FROM patients
    UNION ALL SELECT 'patients', 'status', status FROM patients
    UNION ALL SELECT 'settlements', 'settlement_status', settlement_status FROM settlements
    UNION ALL SELECT 'vaccine_batches', 'release_status', release_status FROM vaccine_batches
)
SELECT table_name, column_name, code,
       count(*) FILTER (text = code) AS exact_rows,
       count(*) FILTER (text <> code AND lower(trim(text, ' ')) = lower(code)) AS misspelt_rows
FROM codes LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
