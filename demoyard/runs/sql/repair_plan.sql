-- with: test_jobs, last_runs
SELECT job_id, demo_name, run_id,
       CASE WHEN run_id IS NULL THEN 'no_runs'
            WHEN coalesce(life_cycle_state, '') <> 'TERMINATED' THEN 'not_terminated'
            WHEN result_state = 'SUCCESS' THEN 'already_succeeded'
            WHEN failed_keys IS NULL THEN 'nothing_to_repair'
            ELSE 'repair' END AS action,
       CASE WHEN action = 'repair' THEN failed_keys END AS rerun_tasks
FROM test_jobs
LEFT JOIN last_runs USING (job_id)
LEFT JOIN (
    SELECT run_id, string_agg(DISTINCT t.task_key, ',' ORDER BY t.task_key) AS failed_keys
    FROM (SELECT run_id, unnest(tasks) AS t FROM last_runs)
    WHERE t.result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')
    GROUP BY run_id
) USING (run_id)
