-- with: polled_runs
SELECT job_id, task_key, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       failures / attempts AS failure_rate,
       count(DISTINCT used_commit) FILTER (used_commit <> '' AND verdicts = 2) AS flaky_commits
FROM (
    SELECT job_id, t.task_key, t.used_commit, t.result_state <> 'SUCCESS' AS failed,
           count(DISTINCT failed) OVER (PARTITION BY job_id, t.task_key, t.used_commit) AS verdicts
    FROM (SELECT job_id, unnest(tasks) AS t FROM polled_runs)
    WHERE t.task_key IS NOT NULL AND t.result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')
)
GROUP BY job_id, task_key
