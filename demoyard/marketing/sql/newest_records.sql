-- The newest record of each customer.
SELECT * REPLACE (trim(id, ' ') AS id), count(*) OVER customer AS version_count
FROM raw_customers
WHERE trim(id, ' ') <> ''
WINDOW customer AS (PARTITION BY trim(id, ' '))
QUALIFY row_number() OVER (customer ORDER BY exported_at DESC, record_id DESC) = 1
