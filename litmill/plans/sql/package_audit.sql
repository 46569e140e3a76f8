WITH l AS (SELECT DISTINCT replace(file_name, 'filelist.csv', 'tar.gz') AS archive_name, article_file AS path
           FROM ({lines}) WHERE contains(file_name, '.incr.')),
d AS (SELECT archive_name, member_path AS path, count(DISTINCT coalesce(content, '')) > 1 AS conflicting
      FROM archive_members GROUP BY ALL)
SELECT archive_name, count(l.path) AS listed, count(d.path) AS delivered,
  count(l.path) FILTER (WHERE d.path IS NULL) AS missing, count(d.path) FILTER (WHERE l.path IS NULL) AS unlisted,
  count(*) FILTER (WHERE d.conflicting) AS conflicting,
  archive_name IN (SELECT archive_name FROM l) AND count(l.path) FILTER (WHERE d.path IS NULL) = 0 AS complete
FROM l FULL JOIN d USING (archive_name, path) GROUP BY archive_name
