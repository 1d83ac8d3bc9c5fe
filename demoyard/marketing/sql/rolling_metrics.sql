-- with: mail_days
SELECT *,
       unique_clicks / nullif(total_delivered, 0) AS ctr,
       total_delivered / nullif(total_sent, 0) AS delivery_rate,
       total_optouts / nullif(total_delivered, 0) AS optout_rate,
       total_spam / nullif(total_delivered, 0) AS spam_rate,
       clicks_t7d / nullif(delivered_t7d, 0) AS ctr_t7d,
       clicks_t28d / nullif(delivered_t28d, 0) AS ctr_t28d,
       clicks_t91d / nullif(delivered_t91d, 0) AS ctr_t91d
FROM (
    SELECT *,
           (sum(unique_clicks) OVER w7)::BIGINT AS clicks_t7d,
           (sum(total_delivered) OVER w7)::BIGINT AS delivered_t7d,
           (sum(unique_clicks) OVER w28)::BIGINT AS clicks_t28d,
           (sum(total_delivered) OVER w28)::BIGINT AS delivered_t28d,
           (sum(unique_clicks) OVER w91)::BIGINT AS clicks_t91d,
           (sum(total_delivered) OVER w91)::BIGINT AS delivered_t91d
    FROM mail_days
    WINDOW w7 AS (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
           w28 AS (ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING),
           w91 AS (ORDER BY date RANGE INTERVAL 90 DAYS PRECEDING)
)
