WITH listed AS (
    FROM demo_catalog WHERE coalesce(lifecycle, '') NOT IN ('deprecated', 'removed')
), leading_categories AS (
    FROM unnest(['lakehouse', 'data-engineering', 'governance', 'SQL', 'data-science', 'AI-BI'])
         WITH ORDINALITY AS c(category, place)
), ranked AS (
    SELECT category, row_number() OVER (ORDER BY place NULLS LAST, category) AS category_rank
    FROM leading_categories FULL JOIN (SELECT DISTINCT category FROM listed) USING (category)
)
SELECT category, category_rank,
       count(demo_name) OVER (PARTITION BY category ORDER BY demo_name) AS demo_rank,
       demo_name, title
FROM ranked
LEFT JOIN listed USING (category)
