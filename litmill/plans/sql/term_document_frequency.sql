WITH p AS (SELECT term, pmid, count(*) AS tf FROM ({terms}) GROUP BY term, pmid)
SELECT term, count(*)::BIGINT AS df, sum(tf)::BIGINT AS cf, count(*) / (SELECT count(*) FROM abstracts) AS df_share
FROM p GROUP BY term
