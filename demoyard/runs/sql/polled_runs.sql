-- Each run as last polled. `recency` is 1 for the latest run of a job.
SELECT * REPLACE ([t FOR t IN coalesce(tasks, []) IF t IS NOT NULL] AS tasks),
       list_max([t.used_commit FOR t IN tasks IF t.used_commit <> '']) AS used_commit,
       row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC)
           AS recency
FROM job_runs
WHERE poll_id IN (SELECT max(poll_id) FROM job_runs GROUP BY run_id)
