WITH p AS (SELECT DISTINCT regexp_extract(path, '/csv/([^/]*)\.csv$', 1) AS set_name FROM local_files
           WHERE regexp_matches(path, '/csv/([^/]*)\.csv$')),
t AS (SELECT set_name, set_bytes FROM article_sets WHERE set_name NOT IN (SELECT set_name FROM p))
SELECT set_name, set_bytes, row_number() OVER (ORDER BY set_bytes, set_name)::BIGINT AS handle_order FROM t
