-- Each install that names a demo exactly, with that demo's columns.
SELECT *,
       regexp_replace(regexp_replace(user_email, '@[^@]*$', ''), '[^A-Za-z0-9]', '_', 'g')
           AS user_name
FROM installs
JOIN demo_catalog USING (demo_name)
