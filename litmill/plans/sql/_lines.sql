-- shared: manifest lines with file name, kind, rank and package date
SELECT *,
  regexp_extract(manifest_path, '[^/]*$') AS file_name,
  CASE WHEN contains(regexp_extract(manifest_path, '[^/]*$'), '.baseline.') THEN 'baseline' ELSE 'incr' END AS kind,
  CASE WHEN contains(regexp_extract(manifest_path, '[^/]*$'), '.baseline.') THEN 0 ELSE 1 END AS kind_rank,
  try_strptime(regexp_extract(regexp_extract(manifest_path, '[^/]*$'), '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS package_date
FROM manifest_lines
