WITH k AS (SELECT DISTINCT * FROM ({lines}) WHERE pmid IS NOT NULL AND pmid <> 0),
r AS (SELECT pmid, count(*)::BIGINT AS retraction_lines,
             arg_min(manifest_path, (kind_rank, manifest_path, line_no)) AS first_retraction_path
      FROM k WHERE lower(trim(retracted)) = 'yes' GROUP BY pmid),
w AS (SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY kind_rank DESC, manifest_path DESC, line_no DESC) AS rn FROM k)
SELECT r.pmid, r.retraction_lines, r.first_retraction_path, w.manifest_path AS last_path, w.retracted AS last_flag,
       coalesce(w.retracted = 'no', false) AS restored
FROM r JOIN w ON r.pmid = w.pmid AND w.rn = 1
