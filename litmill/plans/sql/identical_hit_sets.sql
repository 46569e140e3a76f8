WITH s AS (SELECT DISTINCT label, pmid FROM ({hits})),
sets AS (SELECT label, list_sort(list(pmid)) AS members FROM s GROUP BY label)
SELECT list_sort(list(label)) AS labels, count(*)::BIGINT AS n_labels, len(first(members))::BIGINT AS set_size
FROM sets GROUP BY members HAVING count(*) >= 2
