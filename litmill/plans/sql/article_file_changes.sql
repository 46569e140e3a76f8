WITH m AS (SELECT *, regexp_extract(archive_name, 'oa_(.*?)_xml\.', 1) AS grp,
  try_strptime(regexp_extract(archive_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS package_date
  FROM archive_members),
c AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY grp, member_path, package_date
        ORDER BY modified_at DESC NULLS LAST, content DESC NULLS LAST) = 1),
f AS (SELECT grp, member_path, package_date, content,
        row_number() OVER w AS number, lag(content) OVER w AS earlier
      FROM c WINDOW w AS (PARTITION BY grp, member_path ORDER BY package_date))
SELECT grp, member_path, package_date, CASE WHEN number = 1 THEN 'added' ELSE 'changed' END AS change, content
FROM f WHERE number = 1 OR content IS DISTINCT FROM earlier
