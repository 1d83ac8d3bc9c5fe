-- with: demo_touches
SELECT demo_name, commit_sha, committed_at, count(file) AS file_count,
       count(*) FILTER (starts_with(file, d.demo_path || '/')) AS inside_count
FROM demo_catalog d
LEFT JOIN demo_touches USING (demo_name)
GROUP BY ALL
