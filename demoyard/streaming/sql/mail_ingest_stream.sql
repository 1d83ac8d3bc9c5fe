-- with: clean_events
SELECT event_id, campaign_id, customer_id, event_type, event_ts,
       CASE WHEN event_ts IS NULL THEN 'no_time'
            WHEN coalesce(event_type, '')
                 NOT IN ('sent', 'delivered', 'bounce', 'open', 'click', 'optout', 'spam')
                 THEN 'bad_type'
            WHEN NOT EXISTS (FROM raw_campaigns c WHERE c.campaign_id = e.campaign_id)
                 THEN 'unknown_campaign'
       END AS reject_reason
FROM clean_events e
