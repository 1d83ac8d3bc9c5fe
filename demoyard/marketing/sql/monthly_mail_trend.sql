-- with: mail_days
SELECT *,
       total_sent - lag(total_sent) OVER months AS sent_change,
       total_delivered - lag(total_delivered) OVER months AS delivered_change,
       unique_clicks - lag(unique_clicks) OVER months AS clicks_change
FROM (
    SELECT month_start,
           coalesce(sum(total_sent), 0)::BIGINT AS total_sent,
           coalesce(sum(total_delivered), 0)::BIGINT AS total_delivered,
           coalesce(sum(unique_clicks), 0)::BIGINT AS unique_clicks
    FROM (
        SELECT (date_trunc('month', (SELECT max(date) FROM mail_days)) - to_months(back))::DATE
               AS month_start
        FROM range(7) AS steps(back)
    )
    LEFT JOIN mail_days ON date_trunc('month', date) = month_start
    WHERE month_start IS NOT NULL
    GROUP BY month_start
)
WINDOW months AS (ORDER BY month_start)
QUALIFY sent_change IS NOT NULL
