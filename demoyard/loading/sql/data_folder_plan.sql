SELECT demo_name, (place - 1)::INTEGER AS folder_index, route,
       CASE route WHEN 'table' THEN spec.target_table_name
                  WHEN 'landing' THEN spec.target_volume_folder END AS target,
       count(file_id) AS file_count, coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes
FROM (
    SELECT demo_name, place, spec,
           CASE WHEN spec.target_table_name <> '' THEN 'table'
                WHEN coalesce(spec.target_volume_folder, '') = '' THEN 'no_target'
                WHEN spec.source_format IN ('csv', 'json', 'parquet') THEN 'landing'
                ELSE 'bad_format' END AS route
    FROM demo_catalog,
         unnest([f FOR f IN data_folders IF f IS NOT NULL]) WITH ORDINALITY AS s(spec, place)
)
LEFT JOIN stored_files
     ON store = 'origin' AND object_type = 'FILE'
    AND regexp_extract(file_path, '^(.*)/[^/]+$', 1) = nullif(spec.source_folder, '')
    AND (route = 'landing'
         OR route = 'table' AND ends_with(file_path, '.' || nullif(spec.source_format, '')))
GROUP BY 1, 2, 3, 4
