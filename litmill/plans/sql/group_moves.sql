WITH k AS (SELECT *, CASE WHEN regexp_matches(file_name, 'oa_.*?_xml\.') THEN regexp_extract(file_name, 'oa_(.*?)_xml\.', 1) END AS grp
           FROM ({lines}) WHERE pmid IS NOT NULL AND pmid <> 0),
b AS (SELECT pmid, arg_max(grp, (manifest_path, line_no)) AS baseline_grp FROM k WHERE kind = 'baseline' GROUP BY pmid),
d AS (SELECT k.*, b.baseline_grp FROM k JOIN b ON k.pmid = b.pmid WHERE k.kind = 'incr')
SELECT pmid, baseline_grp, arg_max(grp, (package_date, manifest_path, line_no)) AS latest_grp,
       min(package_date) FILTER (WHERE grp IS DISTINCT FROM baseline_grp) AS first_move_date
FROM d GROUP BY pmid, baseline_grp
HAVING count(*) FILTER (WHERE grp IS DISTINCT FROM baseline_grp) > 0
