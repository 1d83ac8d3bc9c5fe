-- with: last_runs
SELECT org_id, count(*) AS total_jobs,
       count(*) FILTER (result_state = 'SUCCESS') AS succeeded,
       count(*) FILTER (result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')) AS failed,
       count(*) FILTER (life_cycle_state = 'RUNNING') AS running,
       count(*) - count(run_id) AS never_run,
       bool_and(result_state IS NOT DISTINCT FROM 'SUCCESS') AS gate_passed
FROM workspace_assets
LEFT JOIN last_runs ON job_id = asset_id
WHERE kind = 'job'
GROUP BY org_id
