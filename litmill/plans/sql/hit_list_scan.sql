SELECT label, line_no, pmid FROM ({hits})
