-- Each hit once, with its parameters. A value that is no UTF-8 is left undecoded.
SELECT hit_id, hit_ts, received_at,
       p[1] AS category, p[2] AS org_id, p[3] AS notebook, p[4] AS demo_name, p[5] AS event,
       p[6] AS user_hash
FROM (
    SELECT *,
           [nullif(coalesce(try(url_decode(replace(raw, '+', ' '))), raw), '')
            FOR raw IN [regexp_extract(query, '(?:^|&)' || name || '=([^&]*)', 1)
                        FOR name IN ['category', 'org_id', 'notebook', 'demo_name', 'event',
                                     'user_hash']]] AS p
    FROM (SELECT DISTINCT *, regexp_extract(url, '\?([^#]*)', 1) AS query FROM usage_hits)
)
