"""Ad impressions: engagement, spend and clicks per campaign."""
