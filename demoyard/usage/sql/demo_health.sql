-- with: parsed_hits, polled_runs, test_jobs
WITH finished AS (
    SELECT demo_name, count(*) AS runs, count(*) FILTER (result_state = 'SUCCESS') AS passed
    FROM test_jobs JOIN polled_runs USING (job_id)
    WHERE result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')
    GROUP BY demo_name
)
SELECT d.demo_name, d.category, coalesce(runs, 0) AS finished_runs, passed / runs AS success_rate,
       (SELECT count(DISTINCT event_id) FROM release_events e
        WHERE e.demo_name = d.demo_name AND kind = 'fix_attempt') AS fix_attempts,
       (SELECT count(*) FROM installs i
        WHERE i.demo_name = d.demo_name OR list_contains(d.former_names, i.demo_name))
           AS install_count,
       (SELECT count(*) FROM parsed_hits h WHERE h.demo_name = d.demo_name AND event = 'VIEW')
           AS view_count
FROM demo_catalog d
LEFT JOIN finished USING (demo_name)
