WITH k AS (SELECT * FROM ({lines}) WHERE landed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k)
SELECT pmid, manifest_path, line_no, accession_id, article_file, retracted, landed_at,
       split_part(manifest_path, 'xml/', 1) || 'xml/' || article_file AS article_path
FROM w WHERE rn = 1 AND retracted = 'no'
