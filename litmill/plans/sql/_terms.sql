-- shared: folded tokens of every abstract (pmid, term)
SELECT pmid, unnest(regexp_extract_all(
  lower(replace(replace(replace(strip_accents(coalesce(title, '') || ' ' || coalesce(abstract, '')),
        'ß', 'ss'), 'æ', 'ae'), 'ø', 'o')), '[a-z0-9]+')) AS term
FROM abstracts
