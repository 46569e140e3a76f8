WITH m AS (SELECT *,
  CASE WHEN regexp_matches(archive_name, 'oa_.*?_xml\.') THEN regexp_extract(archive_name, 'oa_(.*?)_xml\.', 1) END AS grp,
  try_strptime(regexp_extract(archive_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS package_date
  FROM archive_members),
w AS (SELECT *, row_number() OVER (PARTITION BY grp, member_path
        ORDER BY package_date DESC NULLS LAST, modified_at DESC NULLS LAST, content DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY grp, member_path) AS copies FROM m)
SELECT grp, member_path, archive_name, package_date, member_bytes, modified_at, content, copies::BIGINT AS copies
FROM w WHERE rn = 1
