-- with: release_status_fold
SELECT repo_id, release_id, demo_name,
       (row_number() OVER (PARTITION BY repo_id ORDER BY demo_name))::INTEGER AS line_number,
       status,
       concat(demo_name, ': ', status,
              ' - ' || left(nullif(error_summary, ''), 50) || '...',
              ' (' || nullif(fix_attempts, 0) || ' fix attempts)') AS summary_line
FROM release_status_fold f
WHERE release_id = (SELECT max(release_id) FROM release_events e WHERE e.repo_id = f.repo_id)
