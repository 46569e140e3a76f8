WITH k AS ({lines}),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid
        ORDER BY kind_rank DESC, package_date DESC NULLS LAST, manifest_path DESC, line_no DESC) AS rn FROM k)
SELECT pmid, manifest_path, line_no, kind, package_date, article_file, accession_id, last_updated, license, retracted
FROM w WHERE rn = 1
