WITH k AS ({lines}),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k),
cur AS (SELECT *, split_part(manifest_path, 'xml/', 1) || 'xml/' || article_file AS article_path
        FROM w WHERE rn = 1 AND retracted = 'no'),
g AS (SELECT pmid, string_agg(file_name, '|' ORDER BY file_name) AS matched_queries FROM ({hits}) GROUP BY pmid)
SELECT g.pmid, g.matched_queries, cur.manifest_path, cur.line_no, cur.article_file, cur.article_citation,
       cur.accession_id, cur.last_updated, cur.license, cur.retracted, cur.article_path
FROM g LEFT JOIN cur ON g.pmid = cur.pmid
