WITH k AS ({lines}),
s AS (SELECT pmid, manifest_path, line_no, retracted, split_part(manifest_path, 'xml/', 1) || 'xml/' || article_file AS path
      FROM k WHERE landed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) = 1),
u AS (SELECT pmid, manifest_path, line_no, retracted, split_part(manifest_path, 'xml/', 1) || 'xml/' || article_file AS path
      FROM k WHERE landed_at <= TIMESTAMPTZ '2026-01-08 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) = 1),
b AS (SELECT pmid, o.path AS old_path, n.path AS new_path, o.manifest_path AS old_list, n.manifest_path AS new_list,
        o.line_no AS old_line, n.line_no AS new_line
      FROM (SELECT * FROM s WHERE retracted = 'no') o FULL JOIN (SELECT * FROM u WHERE retracted = 'no') n USING (pmid))
SELECT pmid, CASE WHEN old_list IS NULL THEN 'added' WHEN new_list IS NULL THEN 'removed'
    WHEN old_path IS DISTINCT FROM new_path THEN 'moved' ELSE 'updated' END AS change, old_path, new_path
FROM b WHERE (old_list IS DISTINCT FROM new_list OR old_line IS DISTINCT FROM new_line)
  AND pmid IN (SELECT pmid FROM ({hits}))
