-- The counters of each campaign and day.
-- with: clean_events
SELECT campaign_id, date,
       count(*) FILTER (event_type = 'sent') AS total_sent,
       count(*) FILTER (event_type = 'delivered') AS total_delivered,
       count(DISTINCT customer_id) FILTER (event_type = 'click') AS unique_clicks,
       count(*) FILTER (event_type = 'optout') AS total_optouts,
       count(*) FILTER (event_type = 'spam') AS total_spam
FROM clean_events
WHERE date IS NOT NULL
GROUP BY ALL
