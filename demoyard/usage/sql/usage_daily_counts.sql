-- with: parsed_hits
SELECT hit_ts::DATE AS hit_date, category, event, count(*) AS hit_count,
       count(DISTINCT org_id) AS org_count, count(DISTINCT user_hash) AS user_count
FROM parsed_hits
WHERE hit_ts IS NOT NULL AND event IN ('INSTALL', 'CREATE_CLUSTER', 'LIST', 'VIEW')
GROUP BY ALL
