SELECT batch_id, product_name, manufacture_date, expiry_date, potency_pct,
       concat_ws(',',
           CASE WHEN batch_id IS NULL THEN 'batch_id' END,
           CASE WHEN product_name IS NULL THEN 'product_name' END,
           CASE WHEN try_strptime(trim(manufacture_date), '%Y-%m-%d') IS NULL THEN 'manufacture_date' END,
           CASE WHEN try_strptime(trim(expiry_date), '%Y-%m-%d') IS NULL THEN 'expiry_date' END,
           CASE WHEN potency_pct IS NULL OR isnan(potency_pct) THEN 'potency_pct' END) AS missing_columns
FROM vaccine_batches
WHERE missing_columns <> ''
