WITH k AS ({lines}),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k)
SELECT pmid, manifest_path, line_no, kind, article_file, article_citation, accession_id, last_updated, license,
       retracted, landed_at, split_part(manifest_path, 'xml/', 1) || 'xml/' || article_file AS article_path
FROM w WHERE rn = 1 AND retracted = 'no'
