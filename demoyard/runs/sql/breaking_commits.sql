-- with: test_jobs, polled_runs, demo_touches
WITH broken AS (
    SELECT demo_name, repo_id, run_id, lag(run_id) OVER history AS previous_run_id,
           lag(used_commit) OVER history AS good_commit, used_commit AS bad_commit
    FROM demo_catalog JOIN test_jobs USING (demo_name) JOIN polled_runs USING (job_id)
    WHERE preference = 1 AND NOT has_old_name
      AND result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')
    WINDOW history AS (PARTITION BY job_id ORDER BY recency DESC)
    QUALIFY result_state <> 'SUCCESS' AND lag(result_state) OVER history = 'SUCCESS'
)
SELECT b.demo_name, run_id, previous_run_id, good_commit, bad_commit,
       CASE WHEN count(good.commit_sha) > 0 AND count(bad.commit_sha) > 0
            THEN count(DISTINCT t.commit_sha) END AS suspect_count,
       first(t.commit_sha ORDER BY t.committed_at, t.commit_sha) AS first_suspect
FROM broken b
LEFT JOIN repo_commits good ON good.repo_id = b.repo_id AND good.commit_sha = good_commit
LEFT JOIN repo_commits bad ON bad.repo_id = b.repo_id AND bad.commit_sha = bad_commit
LEFT JOIN demo_touches t ON t.demo_name = b.demo_name
     AND t.committed_at > good.committed_at AND t.committed_at <= bad.committed_at
GROUP BY 1, 2, 3, 4, 5
