WITH counts (table_name, column_name, all_rows, present, readable_count) AS (
    SELECT 'settlements', 'settlement_ts', count(*), count(settlement_ts),
           count(try_cast(trim(settlement_ts) AS TIMESTAMPTZ))
    FROM settlements
    UNION ALL
    SELECT 'vital_observations', 'reading_ts', count(*), count(reading_ts),
           count(try_cast(trim(reading_ts) AS TIMESTAMPTZ))
    FROM vital_observations
    UNION ALL
    SELECT 'bioreactor_runs', 'start_ts', count(*), count(start_ts),
           count(try_cast(trim(start_ts) AS TIMESTAMPTZ))
    FROM bioreactor_runs
    UNION ALL
    SELECT 'bioreactor_runs', 'end_ts', count(*), count(end_ts),
           count(try_cast(trim(end_ts) AS TIMESTAMPTZ))
    FROM bioreactor_runs
    UNION ALL
    SELECT 'merchants', 'onboarding_date', count(*), count(onboarding_date),
           count(try_strptime(trim(onboarding_date), '%Y-%m-%d'))
    FROM merchants
    UNION ALL
    SELECT 'music_tracks', 'release_date', count(*), count(release_date),
           count(try_strptime(trim(release_date), '%Y-%m-%d'))
    FROM music_tracks
    UNION ALL
    SELECT 'vaccine_batches', 'manufacture_date', count(*), count(manufacture_date),
           count(try_strptime(trim(manufacture_date), '%Y-%m-%d'))
    FROM vaccine_batches
    UNION ALL
    SELECT 'vaccine_batches', 'expiry_date', count(*), count(expiry_date),
           count(try_strptime(trim(expiry_date), '%Y-%m-%d'))
    FROM vaccine_batches
    UNION ALL
    SELECT 'vital_observations', 'systolic', count(*), count(systolic),
           count(CASE WHEN regexp_full_match(systolic, ' *[+-]?[0-9]+ *') THEN try_cast(systolic AS INTEGER) END)
    FROM vital_observations
    UNION ALL
    SELECT 'vital_observations', 'heart_rate', count(*), count(heart_rate),
           count(CASE WHEN regexp_full_match(heart_rate, ' *[+-]?[0-9]+ *') THEN try_cast(heart_rate AS INTEGER) END)
    FROM vital_observations
)
SELECT table_name, column_name, all_rows - present AS null_count, readable_count,
       present - readable_count AS unreadable_count
FROM counts
