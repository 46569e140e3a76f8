WITH s AS (SELECT DISTINCT label, pmid FROM ({hits})),
z AS (SELECT label, count(*) AS size FROM s GROUP BY label),
p AS (SELECT a.label AS label_a, b.label AS label_b, count(*) AS shared
      FROM s a JOIN s b ON a.pmid = b.pmid AND a.label < b.label GROUP BY 1, 2)
SELECT p.label_a, p.label_b, p.shared::BIGINT AS shared, za.size::BIGINT AS size_a, zb.size::BIGINT AS size_b,
       p.shared / (za.size + zb.size - p.shared) AS jaccard
FROM p JOIN z za ON za.label = p.label_a JOIN z zb ON zb.label = p.label_b
