WITH n AS (SELECT *, regexp_extract(manifest_path, '[^/]*$') AS fn FROM manifest_lines),
p AS (SELECT *,
  regexp_full_match(fn, 'oa_([^.]+)_xml\.([^.]+)\.baseline\.(\d{4}-\d{2}-\d{2})\.filelist\.csv') AS is_base,
  regexp_full_match(fn, 'oa_([^.]+)_xml\.incr\.(\d{4}-\d{2}-\d{2})\.filelist\.csv') AS is_incr FROM n)
SELECT manifest_path, line_no,
  CASE WHEN is_base THEN regexp_extract(fn, '^oa_([^.]+)_xml\.', 1) ELSE regexp_extract(fn, '^oa_([^.]+)_xml\.', 1) END AS grp,
  CASE WHEN is_base THEN 'baseline' ELSE 'incr' END AS kind,
  try_strptime(regexp_extract(fn, '(\d{4}-\d{2}-\d{2})\.filelist\.csv$', 1), '%Y-%m-%d')::DATE AS package_date,
  article_file, article_citation, accession_id, last_updated, pmid, license, retracted, landed_at
FROM p WHERE is_base OR is_incr
