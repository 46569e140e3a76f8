WITH k AS ({lines}),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k),
lat AS (SELECT pmid, retracted FROM w WHERE rn = 1 AND pmid IS NOT NULL),
g AS (SELECT pmid, count(DISTINCT file_name)::BIGINT AS n_lists FROM ({hits}) GROUP BY pmid)
SELECT g.pmid, CASE WHEN lat.pmid IS NOT NULL THEN 'retracted' ELSE 'absent' END AS reason, g.n_lists
FROM g LEFT JOIN lat ON g.pmid = lat.pmid
WHERE lat.pmid IS NULL OR lat.retracted IS DISTINCT FROM 'no'
