"""Keys carried in file names: licence group, package kind, package date, labels.

The archive names its packages and file lists ``oa_<grp>_xml.<shard>.baseline.<date>.filelist.csv``
and ``oa_<grp>_xml.incr.<YYYY-MM-DD>.filelist.csv``; packages end in ``.tar.gz`` instead.
These helpers turn such names into ordinary columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict file-list name patterns: group and shard free of dots, ISO date.
BASELINE_LIST = r"^oa_([^.]+)_xml\.([^.]+)\.baseline\.(\d{4}-\d{2}-\d{2})\.filelist\.csv$"
INCR_LIST = r"^oa_([^.]+)_xml\.incr\.(\d{4}-\d{2}-\d{2})\.filelist\.csv$"

# Remote index name patterns: any non-empty shard and date text for baselines.
LISTED_BASELINE = r"^oa_(.+?)_xml\..+\.baseline\.(.+)\.filelist\.csv$"
LISTED_INCR = r"^oa_(.+?)_xml\.incr\.(\d{4}-\d{2}-\d{2})\.filelist\.csv$"

ISO_DATE = r"(\d{4}-\d{2}-\d{2})"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_c(path), "/", -1)


def kind_of(name: Column | str) -> Column:
    """``baseline`` when the name contains ``.baseline.``, else ``incr``."""
    return F.when(_c(name).contains(".baseline."), F.lit("baseline")).otherwise(F.lit("incr"))


def kind_rank(name: Column | str) -> Column:
    """0 for baseline lists, 1 for daily lists: baselines sort first."""
    return F.when(_c(name).contains(".baseline."), F.lit(0)).otherwise(F.lit(1))


def grp_of(name: Column | str) -> Column:
    """Text between the first ``oa_`` and the next ``_xml.``; null when absent."""
    g = F.regexp_extract(_c(name), r"oa_(.*?)_xml\.", 1)
    return F.when(_c(name).rlike(r"oa_.*?_xml\."), g)


def package_date_of(name: Column | str) -> Column:
    """The first ISO date in the name, as a date; null when there is none."""
    return F.try_to_date(F.regexp_extract(_c(name), ISO_DATE, 1), "yyyy-MM-dd")


def strict_list_parts(name: Column | str) -> dict[str, Column]:
    """Group, kind and date under the strict file-list patterns; kind is null on no match."""
    n = _c(name)
    is_base = n.rlike(BASELINE_LIST)
    is_incr = n.rlike(INCR_LIST)
    grp = F.when(is_base, F.regexp_extract(n, BASELINE_LIST, 1)).when(
        is_incr, F.regexp_extract(n, INCR_LIST, 1)
    )
    kind = F.when(is_base, F.lit("baseline")).when(is_incr, F.lit("incr"))
    date_text = F.when(is_base, F.regexp_extract(n, BASELINE_LIST, 3)).when(
        is_incr, F.regexp_extract(n, INCR_LIST, 2)
    )
    return {"grp": grp, "kind": kind, "package_date": F.try_to_date(date_text, "yyyy-MM-dd")}


def strip_affixes(c: Column | str, prefix: str, suffix: str) -> Column:
    """Remove a leading ``prefix`` and a trailing ``suffix`` when present."""
    col = _c(c)
    out = F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)
    return _drop_suffix(out, suffix)


def _drop_suffix(col: Column, suffix: str) -> Column:
    return F.when(
        col.endswith(suffix), F.substring(col, F.lit(1), F.length(col) - F.lit(len(suffix)))
    ).otherwise(col)


def hit_list_label(file_name: Column | str) -> Column:
    """``csv/<label>.csv`` to ``<label>``."""
    return strip_affixes(file_name, "csv/", ".csv")


def response_label(file_name: Column | str) -> Column:
    """``esearch/<label>.xml`` to ``<label>``."""
    return strip_affixes(file_name, "esearch/", ".xml")


def article_path(manifest_path: Column | str, article_file: Column | str) -> Column:
    """Manifest path up to its first ``xml/``, then ``xml/``, then the article file."""
    return F.concat(F.substring_index(_c(manifest_path), "xml/", 1), F.lit("xml/"), _c(article_file))


def archive_for_list(filelist_name: Column | str) -> Column:
    """Package archive name for a file-list name."""
    return F.replace(_c(filelist_name), F.lit("filelist.csv"), F.lit("tar.gz"))
