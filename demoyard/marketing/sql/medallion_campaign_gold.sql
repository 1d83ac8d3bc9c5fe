-- with: clean_events, newest_records
SELECT *,
       unique_clicks / nullif(total_delivered, 0) AS ctr,
       total_delivered / nullif(total_sent, 0) AS delivery_rate,
       cost / nullif(unique_clicks, 0) AS cost_per_click
FROM (
    SELECT c.campaign_id, nullif(trim(campaign_name, ' '), '') AS campaign_name, cost,
           count(*) FILTER (event_type = 'sent') AS total_sent,
           count(*) FILTER (event_type = 'delivered') AS total_delivered,
           count(DISTINCT customer_id) FILTER (event_type = 'click') AS unique_clicks,
           count(*) FILTER (event_type = 'optout') AS total_optouts,
           count(*) FILTER (event_type = 'spam') AS total_spam,
           count(DISTINCT r.id) FILTER (event_type = 'delivered') AS customers_reached
    FROM (SELECT DISTINCT * FROM raw_campaigns) c
    LEFT JOIN clean_events e ON e.campaign_id = c.campaign_id AND e.event_ts IS NOT NULL
    LEFT JOIN newest_records r ON r.id = e.customer_id
    GROUP BY ALL
)
