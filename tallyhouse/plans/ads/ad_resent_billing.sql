WITH surplus AS (FROM ad_impressions EXCEPT ALL SELECT DISTINCT * FROM ad_impressions)
SELECT campaign_id, count(*) AS surplus_impressions, coalesce(sum(spend_amount), 0) AS surplus_spend,
       count(*) FILTER (clicked = 'Y') AS surplus_clicks
FROM surplus SEMI JOIN ad_campaigns USING (campaign_id)
WHERE delivery_status = 'DELIVERED'
GROUP BY campaign_id
