-- with: known_installs
SELECT i.org_id, cluster_name, max(install_id) AS install_id,
       count(DISTINCT install_id) AS install_count, min(asset_id) AS asset_id,
       CASE WHEN count(asset_id) > 0 THEN 'update' ELSE 'create' END AS action
FROM (SELECT *, 'demos-' || demo_name || '-' || user_name AS cluster_name FROM known_installs) i
LEFT JOIN workspace_assets a
     ON a.org_id = i.org_id AND kind = 'cluster' AND asset_name = cluster_name
WHERE NOT coalesce(use_current_cluster, false) AND NOT coalesce(serverless, false)
  AND demo_name NOT LIKE 'aibi%' AND coalesce(create_cluster, true)
GROUP BY 1, 2
