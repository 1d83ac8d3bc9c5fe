SELECT asset_id, org_id, cluster_name, state_group, list_rank,
       is_match AND row_number() OVER (
           PARTITION BY org_id, is_match ORDER BY asset_state <> 'RUNNING', list_rank) = 1 AS is_pick
FROM (
    SELECT *, asset_name AS cluster_name,
           coalesce(asset_name ILIKE '%retail%', false) AS is_match,
           CASE WHEN asset_state IN ('RUNNING', 'PENDING', 'RESIZING', 'RESTARTING') THEN 'live'
                WHEN asset_state IN ('TERMINATED', 'TERMINATING', 'ERROR') THEN 'stopped'
           END AS state_group,
           row_number() OVER (PARTITION BY org_id ORDER BY state_group = 'stopped', asset_id)
               AS list_rank
    FROM workspace_assets
    WHERE kind = 'cluster' AND cluster_source IN ('UI', 'API') AND state_group IS NOT NULL
)
