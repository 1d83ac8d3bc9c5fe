-- with: listed_entries
SELECT demo_name, coalesce(top_level, nested) AS first_path,
       CASE WHEN top_level IS NOT NULL THEN 'top_level' WHEN nested IS NOT NULL THEN 'nested'
            ELSE 'none' END AS pick_rule,
       visible::INTEGER AS visible_count
FROM (
    SELECT demo_name,
           min(clean_path) FILTER (NOT contains(clean_path, '/')) AS top_level,
           min(clean_path) FILTER (NOT contains(clean_path, 'resources')) AS nested,
           count(DISTINCT clean_path) FILTER (NOT contains(clean_path, '_resources')) AS visible
    FROM demo_catalog
    LEFT JOIN listed_entries USING (demo_name)
    GROUP BY demo_name
)
