WITH watched AS (
    SELECT *, CASE WHEN ad_length_seconds > 0 THEN watched_seconds / ad_length_seconds * 100 ELSE 0 END AS watch_pct
    FROM ad_impressions JOIN ad_campaigns USING (campaign_id)
), banded AS (
    SELECT *, CASE WHEN watch_pct >= 80 THEN 'High' WHEN watch_pct >= 40 THEN 'Medium' ELSE 'Low' END AS engagement_band
    FROM watched
)
SELECT impression_id, campaign_id, campaign_name, watch_pct, engagement_band FROM banded
