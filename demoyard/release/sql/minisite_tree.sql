-- with: listed_entries
SELECT *, (row_number() OVER (PARTITION BY demo_name, parent_path
                              ORDER BY NOT is_folder, node_name))::INTEGER AS sibling_rank
FROM (
    SELECT demo_name, array_to_string(names[:depth], '/') AS node_path,
           depth < len(names) AS is_folder, node_name,
           CASE WHEN depth > 1 THEN array_to_string(names[:depth - 1], '/') END AS parent_path,
           depth::INTEGER AS depth, count(*) AS file_count
    FROM (
        SELECT DISTINCT demo_name, string_split(clean_path, '/') AS names
        FROM listed_entries WHERE bundle AND publish_on_website
    ), unnest(names) WITH ORDINALITY AS nodes(node_name, depth)
    GROUP BY ALL
)
