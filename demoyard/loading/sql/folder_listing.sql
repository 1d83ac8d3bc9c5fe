SELECT store, array_to_string(names[:depth], '/') AS folder, depth::INTEGER AS depth,
       count(*) AS file_count,
       count(*) FILTER (len(names) = depth + 1) AS direct_files,
       count(DISTINCT names[depth + 1]) FILTER (len(names) > depth + 1) AS subfolders,
       sum(coalesce(strlen(content), 0))::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM (
    SELECT *, string_split(file_path, '/') AS names, unnest(range(1, len(names))) AS depth
    FROM stored_files
    WHERE object_type <> 'DIRECTORY' AND NOT ends_with(file_path, '/')
)
GROUP BY 1, 2, 3
