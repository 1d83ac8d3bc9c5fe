SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
       CASE WHEN ends_with(file_path, '.py') THEN 'python' ELSE 'sql' END AS language,
       content.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
              .replace('"', '&quot;').replace('''', '&#x27;') AS escaped
FROM stored_files
WHERE store = 'repo' AND object_type = 'FILE' AND content IS NOT NULL
  AND (ends_with(file_path, '.py') OR ends_with(file_path, '.sql'))
