WITH watched AS (
    SELECT *, CASE WHEN ad_length_seconds > 0 THEN watched_seconds / ad_length_seconds * 100 ELSE 0 END AS watch_pct
    FROM (SELECT DISTINCT * FROM ad_impressions) JOIN ad_campaigns USING (campaign_id)
), banded AS (
    SELECT *, CASE WHEN watch_pct >= 80 THEN 'High' WHEN watch_pct >= 40 THEN 'Medium' ELSE 'Low' END AS engagement_band
    FROM watched
)
SELECT campaign_id, engagement_band, count(*) AS impression_count, count(*) FILTER (clicked = 'Y') AS click_count,
       100 * click_count / impression_count AS click_pct,
       coalesce(sum(spend_amount), 0) / nullif(click_count, 0) AS cost_per_click
FROM banded WHERE delivery_status = 'DELIVERED'
GROUP BY campaign_id, engagement_band
