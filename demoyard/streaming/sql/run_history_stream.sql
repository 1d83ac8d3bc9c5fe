-- with: polled_runs
SELECT run_id, poll_id, job_id, life_cycle_state, result_state, used_commit,
       len([t FOR t IN tasks IF t.result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')])::INTEGER
           AS failed_tasks,
       recency = 1 AS is_latest
FROM polled_runs
