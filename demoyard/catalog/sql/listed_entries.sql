-- Every notebooks entry of every demo, with its clean path.
SELECT *, array_to_string(parts[greatest(2 * len([p FOR p IN parts IF p = '..']), 1):], '/')
          AS clean_path
FROM (
    SELECT demo_name, demo_path, bundle, (place - 1)::INTEGER AS entry_index, entry.*,
           string_split(entry.path, '/') AS parts
    FROM demo_catalog,
         unnest([n FOR n IN notebooks IF n.path IS NOT NULL]) WITH ORDINALITY AS e(entry, place)
)
