SELECT CAST(impression_ts AS DATE) AS report_date, campaign_id,
       count(*) AS impression_count, sum(spend_amount) AS total_spend,
       count(*) FILTER (clicked = 'Y') AS click_count
FROM (SELECT DISTINCT * FROM ad_impressions)
WHERE delivery_status = 'DELIVERED'
GROUP BY ALL
