SELECT install_id, cluster_name, count(asset_id) AS name_matches,
       min(asset_id) FILTER (custom_tags['project'] = 'demos' AND custom_tags['demo'] = demo_name)
           AS cluster_id
FROM (
    SELECT *, 'demos-' || demo_name || '-'
              || regexp_replace(regexp_replace(user_email, '@[^@]*$', ''), '[^A-Za-z0-9]', '_', 'g')
              AS cluster_name
    FROM installs
) i
LEFT JOIN workspace_assets a
     ON a.org_id = i.org_id AND kind = 'cluster' AND asset_name = cluster_name
GROUP BY 1, 2
