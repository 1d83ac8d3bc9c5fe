-- Each mail event once, with its clean type and its date.
SELECT DISTINCT event_id, campaign_id, customer_id, lower(trim(event_type, ' ')) AS event_type,
       event_ts, event_ts::DATE AS date
FROM mail_events
