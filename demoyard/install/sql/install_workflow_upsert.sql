-- with: known_installs
WITH wishes AS (
    SELECT org_id, demo_name, user_name, install_id, place, 'job' AS kind, w.id AS entry_id,
           try(w.definition ->> '$.settings.name') AS template, w.start_on_install AS flag
    FROM known_installs, unnest(workflows) WITH ORDINALITY AS entries(w, place)
    UNION ALL
    SELECT org_id, demo_name, user_name, install_id, place, 'dataflow', f.id, f.name,
           f.run_after_creation
    FROM known_installs, unnest(dataflows) WITH ORDINALITY AS entries(f, place)
), winners AS (
    SELECT org_id, kind,
           template.replace('{{DEMO_NAME}}', demo_name).replace('{{CURRENT_USER_NAME}}', user_name)
               AS asset_name,
           install_id, entry_id, coalesce(flag OR entry_id = 'init-job', false) AS start_now
    FROM wishes
    WHERE template IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org_id, kind, asset_name
                               ORDER BY install_id DESC, place DESC) = 1
)
SELECT winners.*, min(asset_id) AS asset_id,
       CASE WHEN count(asset_id) > 0 THEN 'update' ELSE 'create' END AS action
FROM winners
LEFT JOIN workspace_assets USING (org_id, kind, asset_name)
GROUP BY ALL
