-- Each demo that is to be released, with the latest run of its test job.
-- with: test_jobs, last_runs
SELECT d.demo_name, demo_path, repo_id, last_runs.* EXCLUDE (job_id), job_id,
       coalesce(len([n FOR n IN notebooks IF n.path IS NOT NULL AND n.pre_run]), 0) AS task_count
FROM demo_catalog d
LEFT JOIN test_jobs j ON j.demo_name = d.demo_name AND preference = 1 AND NOT has_old_name
LEFT JOIN last_runs USING (job_id)
WHERE bundle
