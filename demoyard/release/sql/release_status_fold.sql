SELECT repo_id, release_id, demo_name,
       coalesce(last(state ORDER BY event_ts, event_id) FILTER (state IS NOT NULL), 'pending')
           AS status,
       min(event_ts) FILTER (state = 'running') AS started_at,
       max(event_ts) FILTER (state IN ('success', 'failed')) AS completed_at,
       last(error_summary ORDER BY event_ts, event_id)
           FILTER (state IS NOT NULL AND error_summary IS NOT NULL) AS error_summary,
       count(*) FILTER (kind = 'fix_attempt') AS fix_attempts
FROM (SELECT DISTINCT *, CASE WHEN kind = 'status' THEN status END AS state FROM release_events)
GROUP BY repo_id, release_id, demo_name
