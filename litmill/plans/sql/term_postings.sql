SELECT term, pmid, count(*)::BIGINT AS tf FROM ({terms}) GROUP BY term, pmid
