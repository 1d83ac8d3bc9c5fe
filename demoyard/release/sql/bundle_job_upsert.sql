-- with: tested_demos
SELECT asset_id AS job_id, asset_name AS job_name,
       CASE WHEN demo_name IS NULL THEN 'keep' ELSE 'update' END AS action,
       task_count::INTEGER AS task_count
FROM workspace_assets
LEFT JOIN tested_demos ON job_id = asset_id AND task_count > 0
WHERE kind = 'job'
UNION ALL
SELECT NULL, 'field-demos_' || demo_name, 'create', task_count::INTEGER
FROM tested_demos
WHERE job_id IS NULL AND task_count > 0
