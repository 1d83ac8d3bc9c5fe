-- with: mail_days
SELECT counter, max(date) + step::INTEGER AS forecast_date,
       avg(amount) + regr_slope(amount, day) * (max(day) + step - avg(day)) AS forecast
FROM (
    SELECT *, date - DATE '1970-01-01' AS day
    FROM (UNPIVOT mail_days ON COLUMNS(* EXCLUDE date) INTO NAME counter VALUE amount)
), range(1, 15) AS steps(step)
GROUP BY counter, step
