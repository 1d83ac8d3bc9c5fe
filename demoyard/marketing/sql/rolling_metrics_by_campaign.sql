-- with: campaign_days
SELECT *,
       clicks_t7d / nullif(delivered_t7d, 0) AS ctr_t7d,
       clicks_t28d / nullif(delivered_t28d, 0) AS ctr_t28d,
       clicks_t91d / nullif(delivered_t91d, 0) AS ctr_t91d
FROM (
    SELECT campaign_id, date, total_delivered, unique_clicks,
           (sum(unique_clicks) OVER w7)::BIGINT AS clicks_t7d,
           (sum(total_delivered) OVER w7)::BIGINT AS delivered_t7d,
           (sum(unique_clicks) OVER w28)::BIGINT AS clicks_t28d,
           (sum(total_delivered) OVER w28)::BIGINT AS delivered_t28d,
           (sum(unique_clicks) OVER w91)::BIGINT AS clicks_t91d,
           (sum(total_delivered) OVER w91)::BIGINT AS delivered_t91d
    FROM campaign_days
    WHERE campaign_id IS NOT NULL
    WINDOW w7 AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
           w28 AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING),
           w91 AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 90 DAYS PRECEDING)
)
