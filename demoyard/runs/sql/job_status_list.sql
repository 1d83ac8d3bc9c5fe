-- with: test_jobs, last_runs
SELECT job_id, demo_name, run_id,
       CASE WHEN run_id IS NULL THEN 'NO RUNS'
            ELSE coalesce(result_state, life_cycle_state, 'UNKNOWN') END AS result,
       CASE WHEN result_state = 'SUCCESS' THEN 'succeeded'
            WHEN result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') THEN 'failed'
            WHEN life_cycle_state = 'RUNNING' THEN 'running'
            ELSE 'other' END AS verdict,
       used_commit, coalesce(len(tasks), 0)::INTEGER AS task_count
FROM test_jobs
LEFT JOIN last_runs USING (job_id)
