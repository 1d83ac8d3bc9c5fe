-- with: known_installs
WITH needed AS (
    SELECT org_id, count(DISTINCT install_id) AS install_count,
           identifier.replace('{{CATALOG}}', coalesce(catalog_name, ''))
                     .replace('{{SCHEMA}}', coalesce(schema_name, '')) AS table_name
    FROM (SELECT *, coalesce(target_catalog, default_catalog) AS catalog_name,
                 coalesce(target_schema, default_schema) AS schema_name FROM known_installs),
         unnest(rooms) AS r(room), unnest(room.table_identifiers) AS t(identifier)
    WHERE NOT (contains(identifier, '{{CATALOG}}') AND catalog_name IS NULL)
      AND NOT (contains(identifier, '{{SCHEMA}}') AND schema_name IS NULL)
      AND identifier IS NOT NULL
    GROUP BY ALL
)
SELECT n.org_id, table_name, install_count, asset_id IS NULL AS create_placeholder,
       asset_id IS NULL OR coalesce(list_contains(map_keys(custom_tags), 'mock_table'), false)
           AS drop_after
FROM needed n
LEFT JOIN workspace_assets a ON a.org_id = n.org_id AND kind = 'table' AND asset_name = table_name
QUALIFY row_number() OVER (PARTITION BY n.org_id, table_name ORDER BY asset_id) = 1
