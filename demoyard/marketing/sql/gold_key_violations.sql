WITH customers AS (SELECT nullif(trim(id, ' '), '') AS id FROM raw_customers)
SELECT 'pk_campaigns' AS check_name, campaign_id::VARCHAR AS key_value, count(*) AS row_count
FROM raw_campaigns GROUP BY campaign_id HAVING count(*) > 1 OR campaign_id IS NULL
UNION ALL
SELECT 'pk_customers', id, count(*) FROM customers GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'pk_events', event_id::VARCHAR, count(*)
FROM mail_events GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL
UNION ALL
SELECT 'fk_events_campaign', campaign_id::VARCHAR, count(*)
FROM mail_events ANTI JOIN raw_campaigns USING (campaign_id)
WHERE campaign_id IS NOT NULL GROUP BY campaign_id
UNION ALL
SELECT 'fk_events_customer', customer_id, count(*)
FROM mail_events ANTI JOIN customers ON id = customer_id
WHERE customer_id IS NOT NULL GROUP BY customer_id
