-- with: known_installs, last_runs
SELECT install_id, job_name, job_id, run_id,
       CASE WHEN job_name IS NULL THEN 'no_init_job'
            WHEN job_id IS NULL THEN 'job_missing'
            WHEN run_id IS NULL THEN 'no_runs'
            WHEN life_cycle_state IN ('PENDING', 'RUNNING') THEN 'running'
            WHEN result_state = 'SUCCESS' THEN 'ok'
            ELSE 'failed' END AS status
FROM (
    SELECT install_id, job_name, min(asset_id) AS job_id
    FROM (
        SELECT install_id, org_id,
               replace(replace(try(definition ->> '$.settings.name'), '{{DEMO_NAME}}', demo_name),
                       '{{CURRENT_USER_NAME}}', user_name) AS job_name
        FROM (SELECT *, [w.definition FOR w IN workflows IF w.id = 'init-job'][1] AS definition
              FROM known_installs)
    ) i
    LEFT JOIN workspace_assets a ON a.org_id = i.org_id AND kind = 'job' AND asset_name = job_name
    GROUP BY ALL
)
LEFT JOIN last_runs USING (job_id)
