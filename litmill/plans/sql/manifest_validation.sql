WITH l AS (SELECT manifest_path, line_no, count(*) AS copies, first(pmid) AS pmid, first(retracted) AS retracted,
                  first(last_updated) AS last_updated FROM manifest_lines GROUP BY manifest_path, line_no),
n AS (SELECT *, regexp_extract(manifest_path, '[^/]*$') AS fn FROM l),
i AS (SELECT manifest_path, line_no, list_filter([
        CASE WHEN retracted IS NULL THEN 'null_flag' END,
        CASE WHEN pmid IS NULL THEN 'null_pmid' END,
        CASE WHEN last_updated IS NULL THEN 'null_updated' END,
        CASE WHEN retracted IS NOT NULL AND retracted <> 'no' AND retracted <> 'yes' THEN 'odd_flag' END,
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN NOT (regexp_full_match(fn, 'oa_([^.]+)_xml\.([^.]+)\.baseline\.(\d{4}-\d{2}-\d{2})\.filelist\.csv')
                    OR regexp_full_match(fn, 'oa_([^.]+)_xml\.incr\.(\d{4}-\d{2}-\d{2})\.filelist\.csv')) THEN 'unknown_name' END,
        CASE WHEN pmid = 0 THEN 'zero_pmid' END], lambda x: x IS NOT NULL) AS issues FROM n)
SELECT manifest_path, line_no, issues FROM i WHERE len(issues) > 0
