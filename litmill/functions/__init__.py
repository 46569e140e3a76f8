"""Column-level helpers: text folding and tokens, file-name keys, XML parsing."""
