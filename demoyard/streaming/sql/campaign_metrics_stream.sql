-- with: campaign_days
SELECT *, sum(unique_clicks) OVER week / nullif(sum(total_delivered) OVER week, 0) AS ctr_t7d
FROM campaign_days
WINDOW week AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
