WITH resolved AS (
    SELECT i.* EXCLUDE (demo_name),
           coalesce(
               (SELECT min(d.demo_name) FROM demo_catalog d
                WHERE list_contains(former_names, i.demo_name)),
               (SELECT d.demo_name FROM demo_catalog d WHERE d.demo_name = i.demo_name)
           ) AS resolved_name,
           CASE WHEN install_path IS NULL THEN current_folder
                WHEN install_path LIKE '/%' THEN install_path
                ELSE current_folder || '/' || regexp_replace(install_path, '^\./', '') END AS base
    FROM installs i
)
SELECT install_id, resolved_name,
       CASE WHEN resolved_name IS NULL THEN 'not_found'
            WHEN lifecycle = 'removed' THEN 'removed'
            WHEN (target_catalog IS NOT NULL OR target_schema IS NOT NULL)
                 AND NOT coalesce(custom_schema_supported, false) THEN 'custom_schema_unsupported'
            WHEN concat(coalesce(target_catalog, default_catalog),
                        coalesce(target_schema, default_schema)) LIKE '%-%' THEN 'bad_name'
            ELSE 'ok' END AS status,
       coalesce(target_catalog, default_catalog) AS catalog_name,
       coalesce(target_schema, default_schema) AS schema_name,
       CASE WHEN status = 'ok' THEN regexp_replace(base, '/$', '') || '/' || resolved_name END
           AS demo_folder,
       CASE WHEN status = 'ok'
            THEN coalesce(use_current_cluster OR serverless OR resolved_name LIKE 'aibi%', false)
       END AS on_current_cluster,
       CASE WHEN status = 'ok' THEN coalesce(list_count([n.path FOR n IN notebooks]), 0)::INTEGER
       END AS entry_count
FROM resolved
LEFT JOIN demo_catalog ON demo_name = resolved_name
