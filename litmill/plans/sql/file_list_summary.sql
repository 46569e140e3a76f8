WITH l AS (SELECT manifest_path, line_no, count(*) AS copies, first(pmid) AS pmid, first(retracted) AS retracted,
                  min(landed_at) AS landed_at FROM manifest_lines GROUP BY manifest_path, line_no),
f AS (SELECT manifest_path, count(*)::BIGINT AS lines, (sum(copies) - count(*))::BIGINT AS repeated_lines,
             count(DISTINCT pmid) FILTER (WHERE pmid <> 0)::BIGINT AS distinct_pmids,
             count(*) FILTER (WHERE lower(trim(retracted)) = 'yes')::BIGINT AS retractions,
             min(landed_at) AS landed_at
      FROM l GROUP BY manifest_path),
n AS (SELECT *, regexp_extract(manifest_path, '[^/]*$') AS fn FROM f)
SELECT manifest_path,
  CASE WHEN regexp_matches(fn, 'oa_.*?_xml\.') THEN regexp_extract(fn, 'oa_(.*?)_xml\.', 1) END AS grp,
  CASE WHEN contains(fn, '.baseline.') THEN 'baseline' ELSE 'incr' END AS kind,
  try_strptime(regexp_extract(fn, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS package_date,
  lines, repeated_lines, distinct_pmids, retractions, landed_at,
  (epoch_us(landed_at) - epoch_us(try_strptime(regexp_extract(fn, '(\d{4}-\d{2}-\d{2})', 1) || ' +0000', '%Y-%m-%d %z'))) / 3.6e9 AS delay_hours,
  (epoch_us(landed_at) - epoch_us(try_strptime(regexp_extract(fn, '(\d{4}-\d{2}-\d{2})', 1) || ' +0000', '%Y-%m-%d %z'))) / 3.6e9 > 48 AS late
FROM n
