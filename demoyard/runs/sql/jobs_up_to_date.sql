-- with: test_jobs, last_runs
SELECT *, coalesce(used_commit = head_commit, false) AS up_to_date
FROM (
    SELECT d.demo_name, job_id, used_commit,
           (SELECT commit_sha FROM repo_commits c WHERE c.repo_id = d.repo_id
            ORDER BY committed_at DESC, commit_sha DESC LIMIT 1) AS head_commit
    FROM demo_catalog d
    LEFT JOIN test_jobs j ON j.demo_name = d.demo_name AND preference = 1
    LEFT JOIN last_runs USING (job_id)
)
