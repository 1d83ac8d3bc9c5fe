-- with: clean_events
SELECT customer_id,
       count(*) FILTER (event_type = 'sent') AS sent_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type IN ('optout', 'spam')) > 0 AS opted_out,
       min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts
FROM clean_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
