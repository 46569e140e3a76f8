WITH n AS ({names}),
r AS (SELECT DISTINCT grp, filelist_name, kind, package_date FROM n WHERE side = 'remote'),
l AS (SELECT DISTINCT grp, filelist_name, kind, package_date FROM n WHERE side = 'local'),
b AS (SELECT coalesce(r.grp, l.grp) AS grp, coalesce(r.filelist_name, l.filelist_name) AS filelist_name,
             coalesce(r.kind, l.kind) AS kind, coalesce(r.package_date, l.package_date) AS package_date,
             r.grp IS NOT NULL AS in_remote, l.grp IS NOT NULL AS in_local
      FROM r FULL OUTER JOIN l ON r.grp = l.grp AND r.filelist_name = l.filelist_name),
s AS (SELECT grp, bool_or(kind = 'baseline' AND in_remote AND NOT in_local) AS stale FROM b GROUP BY grp)
SELECT b.grp, filelist_name, kind, package_date, replace(filelist_name, 'filelist.csv', 'tar.gz') AS archive_name,
       in_remote, in_local,
       CASE WHEN s.stale THEN CASE WHEN in_remote THEN 'load' ELSE 'drop' END
            WHEN in_remote AND NOT in_local THEN 'load' ELSE 'keep' END AS action
FROM b JOIN s ON b.grp = s.grp
