WITH n AS ({names})
SELECT grp, package_date FROM n WHERE side = 'remote' AND kind = 'incr'
EXCEPT
SELECT grp, package_date FROM n WHERE side = 'local' AND kind = 'incr'
