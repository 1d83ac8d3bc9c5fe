-- The latest run of each job.
-- with: polled_runs
SELECT * FROM polled_runs WHERE recency = 1
