-- with: tested_demos, demo_touches
SELECT demo_name, run_mode, decision,
       CASE WHEN decision = 'reuse' THEN run_id END AS reused_run_id,
       decision = 'run' AND run_id IS NOT NULL AND life_cycle_state IS DISTINCT FROM 'TERMINATED'
           AS cancel_first
FROM (
    SELECT d.*, run_mode,
           CASE WHEN task_count = 0 THEN 'none'
                WHEN life_cycle_state = 'TERMINATED' AND result_state = 'SUCCESS' AND (
                     run_mode = 'skip'
                     OR run_mode = 'normal' AND base.commit_sha IS NOT NULL AND NOT EXISTS (
                         FROM demo_touches t
                         WHERE t.demo_name = d.demo_name AND t.committed_at > base.committed_at))
                THEN 'reuse'
                ELSE 'run' END AS decision
    FROM tested_demos d
    LEFT JOIN repo_commits base ON base.repo_id = d.repo_id AND base.commit_sha = used_commit,
    unnest(['normal', 'force', 'skip']) AS modes(run_mode)
)
