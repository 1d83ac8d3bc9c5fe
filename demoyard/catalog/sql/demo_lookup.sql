WITH terms AS (SELECT DISTINCT demo_name AS term FROM installs),
matches AS (
    SELECT term, demo_path,
           CASE WHEN demo_path = term THEN 1 WHEN demo_name = term THEN 2 ELSE 3 END AS tier
    FROM terms JOIN demo_catalog ON contains(demo_name, term) OR contains(demo_path, term)
    QUALIFY tier = min(tier) OVER (PARTITION BY term)
)
SELECT term,
       CASE WHEN tier = 1 THEN 'path' WHEN tier = 2 THEN 'name' WHEN tier IS NULL THEN 'not_found'
            WHEN count(*) = 1 THEN 'partial' ELSE 'ambiguous' END AS status,
       count(tier) AS match_count,
       CASE WHEN count(tier) = 1 THEN min(demo_path) END AS demo_path
FROM terms
LEFT JOIN matches USING (term)
GROUP BY term, tier
