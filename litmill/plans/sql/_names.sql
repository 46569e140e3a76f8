-- shared: remote and local file-list names (grp, filelist_name, kind, package_date, side)
WITH toks AS (SELECT DISTINCT grp, unnest(regexp_split_to_array(html, '["''<>/\s]+')) AS tok FROM mirror_listings),
r AS (SELECT grp, tok AS filelist_name, substr(tok, length(grp) + 9) AS rest FROM toks
      WHERE starts_with(tok, 'oa_' || grp || '_xml.')),
l AS (SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '^oa_(.+?)_xml\.(.+)$', 1) AS grp,
             regexp_extract(path, '[^/]*$') AS filelist_name,
             regexp_extract(regexp_extract(path, '[^/]*$'), '^oa_(.+?)_xml\.(.+)$', 2) AS rest
      FROM local_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'oa_(.+?)_xml\.(.+)')),
u AS (SELECT *, 'remote' AS side FROM r UNION ALL SELECT *, 'local' AS side FROM l),
k AS (SELECT grp, filelist_name, side,
  CASE WHEN regexp_full_match(rest, '.+\.baseline\..+\.filelist\.csv') THEN 'baseline'
       WHEN regexp_full_match(rest, 'incr\.(\d{4}-\d{2}-\d{2})\.filelist\.csv')
            AND try_strptime(regexp_extract(rest, '^incr\.(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') IS NOT NULL THEN 'incr' END AS kind,
  CASE WHEN regexp_full_match(rest, '.+\.baseline\..+\.filelist\.csv')
         THEN try_strptime(regexp_extract(rest, '\.baseline\.(.+)\.filelist\.csv$', 1), '%Y-%m-%d')::DATE
       ELSE try_strptime(regexp_extract(rest, '^incr\.(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE END AS package_date
  FROM u)
SELECT DISTINCT * FROM k WHERE kind IS NOT NULL
