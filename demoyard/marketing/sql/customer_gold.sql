-- with: newest_records
SELECT id,
       nullif(trim(first_name, ' '), '') AS first_name,
       nullif(trim(last_name, ' '), '') AS last_name,
       lower(nullif(trim(email, ' '), '')) AS email,
       try_cast(regexp_extract(signup_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS signup_date,
       try_cast(regexp_extract(last_activity_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
           AS last_activity_date,
       CASE lower(trim(customer_segment, ' '))
           WHEN 'new' THEN 'New' WHEN 'loyal' THEN 'Loyal'
           WHEN 'at-risk' THEN 'At-Risk' WHEN 'churned' THEN 'Churned'
       END AS customer_segment,
       try_cast(regexp_extract(lifetime_value, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE)
           AS lifetime_value
FROM newest_records
