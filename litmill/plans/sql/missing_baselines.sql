WITH n AS ({names})
SELECT grp, filelist_name FROM n WHERE side = 'remote' AND kind = 'baseline'
EXCEPT
SELECT grp, filelist_name FROM n WHERE side = 'local' AND kind = 'baseline'
