-- with: clean_events, newest_records
SELECT coalesce(nullif(lower(trim(customer_segment, ' ')), ''), 'unknown') AS customer_segment,
       event_type, count(*) AS event_count, count(DISTINCT customer_id) AS customer_count
FROM clean_events
LEFT JOIN newest_records ON id = customer_id
WHERE event_type IS NOT NULL
GROUP BY 1, 2
