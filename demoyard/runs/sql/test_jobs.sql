-- The jobs that test a demo. `preference` is 1 for the one that counts for its demo.
SELECT *, row_number() OVER (PARTITION BY demo_name ORDER BY has_old_name, job_id) AS preference
FROM (
    SELECT asset_id AS job_id, starts_with(asset_name, 'field-bundle_') AS has_old_name,
           regexp_extract(asset_name, '(?s)^field-(?:demos|bundle)_(.+)', 1) AS demo_name
    FROM workspace_assets
    WHERE kind = 'job'
)
WHERE demo_name <> ''
