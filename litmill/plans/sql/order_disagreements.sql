WITH k AS ({lines}),
p AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k),
d AS (SELECT *, row_number() OVER (PARTITION BY pmid
        ORDER BY kind_rank DESC, package_date DESC NULLS LAST, manifest_path DESC, line_no DESC) AS rn FROM k)
SELECT p.pmid, p.manifest_path AS path_manifest_path, p.retracted AS path_retracted,
       d.manifest_path AS date_manifest_path, d.retracted AS date_retracted,
       coalesce(p.retracted = 'no', false) AS current_by_path, coalesce(d.retracted = 'no', false) AS current_by_date
FROM p JOIN d ON p.pmid IS NOT DISTINCT FROM d.pmid AND p.rn = 1 AND d.rn = 1
WHERE p.manifest_path <> d.manifest_path OR p.line_no <> d.line_no
