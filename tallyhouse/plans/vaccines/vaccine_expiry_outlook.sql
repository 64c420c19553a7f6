WITH batches AS (
    SELECT * REPLACE (CAST(try_strptime(trim(manufacture_date), '%Y-%m-%d') AS DATE) AS manufacture_date,
                      CAST(try_strptime(trim(expiry_date), '%Y-%m-%d') AS DATE) AS expiry_date)
    FROM vaccine_batches
)
SELECT product_name,
       CASE WHEN expiry_date < DATE '2026-01-01' THEN 'Expired'
            WHEN expiry_date <= DATE '2026-01-01' + 90 THEN 'Soon' ELSE 'Later' END AS expiry_band,
       count(DISTINCT batch_id) AS batch_count, min(expiry_date) AS earliest_expiry, min(potency_pct) AS min_potency_pct
FROM batches
WHERE release_status = 'RELEASED' AND COLUMNS(*) IS NOT NULL
GROUP BY ALL
