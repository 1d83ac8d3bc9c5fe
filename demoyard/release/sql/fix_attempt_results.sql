WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, event_id) AS place
    FROM (SELECT DISTINCT * FROM release_events)
), attempts AS (
    SELECT *, row_number() OVER demo AS attempt_number, lead(place) OVER demo AS next_place
    FROM ordered
    WHERE kind = 'fix_attempt'
    WINDOW demo AS (PARTITION BY repo_id, release_id, demo_name ORDER BY place)
)
SELECT repo_id, release_id, demo_name, attempt_number::INTEGER AS attempt_number,
       event_ts AS attempted_at, branch, description,
       coalesce(list_count(files_changed), 0)::INTEGER AS file_count,
       coalesce((SELECT arg_max(r.fix_result, r.place) FROM ordered r
                 WHERE r.repo_id = a.repo_id AND r.release_id = a.release_id
                   AND r.demo_name = a.demo_name AND r.kind = 'fix_result'
                   AND r.fix_result IS NOT NULL
                   AND r.place > a.place AND (r.place < a.next_place OR a.next_place IS NULL)),
                'pending') AS result
FROM attempts a
