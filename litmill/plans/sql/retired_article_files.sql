WITH last_line AS (
    SELECT article_file,
           arg_max(
               struct_pack(r := retracted, p := manifest_path),
               struct_pack(k := CASE WHEN contains(manifest_path, '.baseline.') THEN 0 ELSE 1 END, p := manifest_path, n := line_no)
           ) AS line
    FROM manifest_lines
    GROUP BY article_file
),
files AS (
    SELECT DISTINCT regexp_extract(archive_name, 'oa_(.*?)_xml\.', 1) AS grp, member_path FROM archive_members
),
judged AS (
    SELECT grp, member_path, line.p AS manifest_path,
           CASE WHEN article_file IS NULL THEN 'unlisted'
                WHEN line.r IS DISTINCT FROM 'no' THEN 'retracted'
                WHEN regexp_extract(line.p, 'oa_([^/]*?)_xml\.[^/]*$', 1) <> grp THEN 'moved' END AS reason
    FROM files LEFT JOIN last_line ON article_file = member_path
)
SELECT grp, member_path, reason, manifest_path FROM judged WHERE reason IS NOT NULL
