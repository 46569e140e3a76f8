-- shared: counted hit-list lines (file_name, label, line_no, pmid)
SELECT file_name,
  regexp_replace(regexp_replace(file_name, '^csv/', ''), '\.csv$', '') AS label,
  line_no,
  TRY_CAST(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) AS pmid
FROM (SELECT DISTINCT file_name, line_no, line FROM hit_list_lines)
WHERE line_no <> 1
  AND regexp_full_match(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]+')
