-- with: release_status_fold
SELECT * FROM release_status_fold
