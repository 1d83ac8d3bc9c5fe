-- with: newest_records
SELECT id, record_id, exported_at,
       nullif(lower(trim(email, ' ')), '') AS email,
       nullif(lower(trim(customer_segment, ' ')), '') AS customer_segment,
       version_count
FROM newest_records
