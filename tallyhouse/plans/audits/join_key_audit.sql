SELECT 'settlements' AS fact_table,
       (SELECT count(*) FROM settlements WHERE merchant_id IS NULL) AS null_key_rows,
       (SELECT count(merchant_id) FROM settlements ANTI JOIN merchants USING (merchant_id)) AS orphan_rows,
       (SELECT count(*) FROM settlements SEMI JOIN merchants USING (merchant_id)) AS matched_rows,
       (SELECT count(*) FROM settlements JOIN merchants USING (merchant_id)) AS joined_rows,
       (SELECT count(merchant_id) FROM (SELECT merchant_id FROM merchants GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT merchant_id) FROM merchants ANTI JOIN settlements USING (merchant_id)) AS unused_keys
UNION ALL
SELECT 'vital_observations' AS fact_table,
       (SELECT count(*) FROM vital_observations WHERE patient_id IS NULL) AS null_key_rows,
       (SELECT count(patient_id) FROM vital_observations ANTI JOIN patients USING (patient_id)) AS orphan_rows,
       (SELECT count(*) FROM vital_observations SEMI JOIN patients USING (patient_id)) AS matched_rows,
       (SELECT count(*) FROM vital_observations JOIN patients USING (patient_id)) AS joined_rows,
       (SELECT count(patient_id) FROM (SELECT patient_id FROM patients GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT patient_id) FROM patients ANTI JOIN vital_observations USING (patient_id)) AS unused_keys
UNION ALL
SELECT 'bioreactor_runs' AS fact_table,
       (SELECT count(*) FROM bioreactor_runs WHERE reactor_id IS NULL) AS null_key_rows,
       (SELECT count(reactor_id) FROM bioreactor_runs ANTI JOIN reactors USING (reactor_id)) AS orphan_rows,
       (SELECT count(*) FROM bioreactor_runs SEMI JOIN reactors USING (reactor_id)) AS matched_rows,
       (SELECT count(*) FROM bioreactor_runs JOIN reactors USING (reactor_id)) AS joined_rows,
       (SELECT count(reactor_id) FROM (SELECT reactor_id FROM reactors GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT reactor_id) FROM reactors ANTI JOIN bioreactor_runs USING (reactor_id)) AS unused_keys
UNION ALL
SELECT 'ad_impressions' AS fact_table,
       (SELECT count(*) FROM ad_impressions WHERE campaign_id IS NULL) AS null_key_rows,
       (SELECT count(campaign_id) FROM ad_impressions ANTI JOIN ad_campaigns USING (campaign_id)) AS orphan_rows,
       (SELECT count(*) FROM ad_impressions SEMI JOIN ad_campaigns USING (campaign_id)) AS matched_rows,
       (SELECT count(*) FROM ad_impressions JOIN ad_campaigns USING (campaign_id)) AS joined_rows,
       (SELECT count(campaign_id) FROM (SELECT campaign_id FROM ad_campaigns GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT campaign_id) FROM ad_campaigns ANTI JOIN ad_impressions USING (campaign_id)) AS unused_keys
