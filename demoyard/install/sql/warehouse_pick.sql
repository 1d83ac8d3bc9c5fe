SELECT install_id,
       coalesce(['named', 'default', 'starter', 'endpoint', 'shared'][min(tier)],
                CASE WHEN warehouse_name IS NULL THEN 'create' ELSE 'name_not_found' END)
           AS pick_rule,
       first(asset_id ORDER BY tier, asset_id) FILTER (tier IS NOT NULL) AS warehouse_id,
       first(asset_id ORDER BY statement_tier, asset_id) AS statement_warehouse_id
FROM (
    SELECT install_id, warehouse_name, asset_id,
           CASE WHEN asset_name = warehouse_name THEN 1
                WHEN warehouse_name IS NOT NULL THEN NULL
                WHEN asset_name = 'demos-shared-endpoint' THEN 2
                WHEN asset_name ILIKE '%serverless starter warehouse%' THEN 3
                WHEN asset_name ILIKE '%shared-sql-endpoint%' THEN 4
                WHEN asset_name ILIKE '%shared%' THEN 5 END AS tier,
           CASE WHEN asset_name ILIKE '%shared%' THEN 1 WHEN asset_state = 'RUNNING' THEN 2 ELSE 3
           END AS statement_tier
    FROM installs i
    LEFT JOIN workspace_assets a ON a.org_id = i.org_id AND kind = 'warehouse'
)
GROUP BY install_id, warehouse_name
