-- with: parsed_hits
WITH accepted AS (
    FROM parsed_hits
    WHERE event IN ('INSTALL', 'CREATE_CLUSTER', 'LIST', 'VIEW')
      AND received_at BETWEEN hit_ts AND hit_ts + INTERVAL 24 HOURS
)
SELECT hit_ts::DATE AS hit_date, category, event,
       count(*) AS hit_count, count(DISTINCT user_hash) AS user_count
FROM accepted
WHERE hit_ts::DATE + INTERVAL 48 HOURS <= (SELECT max(hit_ts) FROM accepted)
GROUP BY ALL
