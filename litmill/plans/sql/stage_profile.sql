WITH k AS ({lines}),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k),
cur AS (SELECT * FROM w WHERE rn = 1 AND retracted = 'no'),
g AS (SELECT DISTINCT pmid FROM ({hits}))
SELECT 'manifest_log' AS stage, count(*)::BIGINT AS rows, max(pmid)::BIGINT AS max_pmid FROM manifest_lines
UNION ALL SELECT 'current_manifest', count(*)::BIGINT, max(pmid)::BIGINT FROM cur
UNION ALL SELECT 'hits', count(*)::BIGINT, max(pmid)::BIGINT FROM g
UNION ALL SELECT 'merged', count(*)::BIGINT, max(pmid)::BIGINT FROM g
