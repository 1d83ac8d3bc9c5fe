-- with: campaign_days
SELECT campaign_id, step::INTEGER AS step, last_date + step::INTEGER AS forecast_date,
       CASE WHEN abs(value) <= 1e-6 THEN 0 ELSE value END AS forecast
FROM (
    SELECT *, mean + slope * (last_past_mean + step) AS value
    FROM (
        SELECT campaign_id, max(date) AS last_date, sum(y) / count(*) AS mean,
               (max(x) * count(*) - sum(x)) / count(*) AS last_past_mean,
               (count(*) * sum(x * y) - sum(x) * sum(y))
                   / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope
        FROM (SELECT *, date - DATE '1970-01-01' AS x, total_delivered AS y FROM campaign_days)
        WHERE campaign_id IS NOT NULL AND y > 0
        GROUP BY campaign_id
        HAVING count(*) >= 2
    ), range(1, 8) AS steps(step)
)
