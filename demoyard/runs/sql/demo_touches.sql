-- Each distinct changed file with every demo whose path it starts with.
SELECT DISTINCT demo_name, demo_path, commit_sha, committed_at, file
FROM (SELECT *, unnest(changed_files) AS file FROM repo_commits) c
JOIN demo_catalog d ON d.repo_id = c.repo_id AND starts_with(file, demo_path)
