-- with: parsed_hits
SELECT demo_name, count(*) AS installing_orgs, count(wait) AS viewing_orgs,
       count(wait) / count(*) AS view_rate,
       sum(wait) / count(wait) / 1000000 AS mean_seconds_to_view
FROM (
    SELECT demo_name,
           (SELECT epoch_us(min(v.hit_ts)) FROM parsed_hits v
            WHERE v.event = 'VIEW' AND v.demo_name = i.demo_name AND v.org_id = i.org_id
              AND v.hit_ts BETWEEN installed AND installed + INTERVAL 168 HOURS)
           - epoch_us(installed) AS wait
    FROM (
        SELECT demo_name, org_id, min(hit_ts) AS installed
        FROM parsed_hits
        WHERE event = 'INSTALL' AND hit_ts IS NOT NULL AND demo_name IS NOT NULL
          AND org_id IS NOT NULL
        GROUP BY ALL
    ) i
)
GROUP BY demo_name
