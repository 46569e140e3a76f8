"""Mirror synchronisation: remote listings against local files, and package overlays.

The remote archive publishes, per licence group, an index page listing its
baseline and daily file lists.  A group whose remote baselines are not all
present locally is stale: its whole mirror reloads.  Daily packages are a
set difference, so gaps are filled and late days still count.  Unpacked
daily packages overlay each other: the newest copy of each article file
wins and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmill.functions import paths, xml
from litmill.operators import manifest

# Separators of index-page tokens: quotes, angle brackets, slash, white space.
LISTING_SEPARATORS = r"""["'<>/\s]+"""

REST_BASELINE = r"^.+\.baseline\..+\.filelist\.csv$"
REST_INCR = r"^incr\.(\d{4}-\d{2}-\d{2})\.filelist\.csv$"
BASELINE_DATE = r"\.baseline\.(.+)\.filelist\.csv$"
LOCAL_NAME = r"^oa_(.+?)_xml\.(.+)$"


def _kind_and_date(rest: Column) -> tuple[Column, Column]:
    incr_date = F.try_to_date(F.regexp_extract(rest, REST_INCR, 1), "yyyy-MM-dd")
    is_base = rest.rlike(REST_BASELINE)
    is_incr = rest.rlike(REST_INCR) & incr_date.isNotNull()
    kind = F.when(is_base, F.lit("baseline")).when(is_incr, F.lit("incr"))
    base_date = F.try_to_date(F.regexp_extract(rest, BASELINE_DATE, 1), "yyyy-MM-dd")
    date = F.when(is_base, base_date).when(is_incr, incr_date)
    return kind, date


def remote_names(listings: DataFrame) -> DataFrame:
    """Distinct ``(grp, filelist_name, kind, package_date)`` listed on the index pages."""
    toks = listings.select("grp", F.explode(F.split("html", LISTING_SEPARATORS)).alias("tok")).distinct()
    prefix = F.concat(F.lit("oa_"), F.col("grp"), F.lit("_xml."))
    rest = F.substring(F.col("tok"), F.length(prefix) + 1, 1 << 30)
    kind, date = _kind_and_date(rest)
    return (
        toks.filter(F.col("tok").startswith(prefix))
        .select("grp", F.col("tok").alias("filelist_name"), kind.alias("kind"), date.alias("package_date"))
        .filter(F.col("kind").isNotNull())
    )


def local_names(local_files: DataFrame) -> DataFrame:
    """Distinct ``(grp, filelist_name, kind, package_date)`` present in the local mirror."""
    name = paths.base_name("path")
    rest = F.regexp_extract(name, LOCAL_NAME, 2)
    kind, date = _kind_and_date(rest)
    return (
        local_files.filter(name.rlike(LOCAL_NAME))
        .select(
            F.regexp_extract(name, LOCAL_NAME, 1).alias("grp"), name.alias("filelist_name"),
            kind.alias("kind"), date.alias("package_date"),
        )
        .filter(F.col("kind").isNotNull())
        .distinct()
    )


def missing_baselines(listings: DataFrame, local_files: DataFrame) -> DataFrame:
    """Remote baseline lists absent locally."""
    r = remote_names(listings).filter(F.col("kind") == "baseline").select("grp", "filelist_name")
    l_ = local_names(local_files).filter(F.col("kind") == "baseline").select("grp", "filelist_name")
    return r.join(l_, ["grp", "filelist_name"], "left_anti")


def missing_increments(listings: DataFrame, local_files: DataFrame) -> DataFrame:
    """Remote daily dates absent locally, gaps included."""
    r = remote_names(listings).filter(F.col("kind") == "incr").select("grp", "package_date").distinct()
    l_ = local_names(local_files).filter(F.col("kind") == "incr").select("grp", "package_date")
    return r.join(l_, ["grp", "package_date"], "left_anti")


def sync_plan(listings: DataFrame, local_files: DataFrame) -> DataFrame:
    """Per group and file list: load, keep or drop, with full reloads of stale groups."""
    r = remote_names(listings).withColumn("in_remote", F.lit(True))
    l_ = local_names(local_files).withColumn("in_local", F.lit(True))
    both = r.join(l_, ["grp", "filelist_name"], "full").select(
        "grp", "filelist_name",
        F.coalesce(r["kind"], l_["kind"]).alias("kind"),
        F.coalesce(r["package_date"], l_["package_date"]).alias("package_date"),
        F.coalesce(F.col("in_remote"), F.lit(False)).alias("in_remote"),
        F.coalesce(F.col("in_local"), F.lit(False)).alias("in_local"),
    )
    stale = both.groupBy("grp").agg(
        F.bool_or((F.col("kind") == "baseline") & F.col("in_remote") & ~F.col("in_local")).alias("stale")
    )
    action = (
        F.when(F.col("stale"), F.when(F.col("in_remote"), F.lit("load")).otherwise(F.lit("drop")))
        .when(F.col("in_remote") & ~F.col("in_local"), F.lit("load"))
        .otherwise(F.lit("keep"))
    )
    return both.join(stale, "grp").select(
        "grp", "filelist_name", "kind", "package_date", paths.archive_for_list("filelist_name").alias("archive_name"),
        "in_remote", "in_local", action.alias("action"),
    )


def apply_plan(plan: DataFrame, local_files: DataFrame, mirror_root: str) -> DataFrame:
    """The local file listing after carrying out ``plan``.

    Dropped file lists disappear, loaded ones appear under
    ``<mirror_root>/oa_<grp>/xml/``, and every other local file stays.
    """
    name = paths.base_name("path")
    local = local_files.select("path", "size_bytes", "modified_at").withColumn("filelist_name", name)
    dropped = plan.filter(F.col("action") == "drop").select("filelist_name").distinct()
    kept = local.join(dropped, "filelist_name", "left_anti").drop("filelist_name")
    loaded = plan.filter(F.col("action") == "load").select(
        F.concat(F.lit(mirror_root.rstrip("/") + "/oa_"), F.col("grp"), F.lit("/xml/"), F.col("filelist_name")).alias("path"),
        F.lit(0).cast("long").alias("size_bytes"),
        F.current_timestamp().alias("modified_at"),
    )
    return kept.unionByName(loaded).dropDuplicates(["path"])


# --- package overlays ----------------------------------------------------------


def with_package_keys(members: DataFrame) -> DataFrame:
    """Add ``grp`` and ``package_date`` from the archive name."""
    return members.withColumn("grp", paths.grp_of("archive_name")).withColumn(
        "package_date", paths.package_date_of("archive_name")
    )


def archive_unpack(members: DataFrame) -> DataFrame:
    """Newest copy of every (group, member path): latest package date, then modified time, then content."""
    keyed = with_package_keys(members)
    return keyed.groupBy("grp", "member_path").agg(
        F.max_by(
            F.struct("archive_name", "package_date", "member_bytes", "modified_at", "content"),
            F.struct("package_date", "modified_at", "content"),
        ).alias("w"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "grp", "member_path", "w.archive_name", "w.package_date", "w.member_bytes", "w.modified_at", "w.content",
        F.col("copies").cast("long"),
    )


def _of_files(members: DataFrame, files: DataFrame) -> DataFrame:
    """Members, with their package keys, of the files ``(grp, member_path)`` in ``files``."""
    keyed, wanted = with_package_keys(members), files.select("grp", "member_path").distinct()
    same = keyed["grp"].eqNullSafe(wanted["grp"]) & keyed["member_path"].eqNullSafe(wanted["member_path"])
    return keyed.join(wanted, same, "left_semi")


def file_changes(members: DataFrame) -> DataFrame:
    """The packages that added or changed each file, by package date, with the file's new content.

    A package's copy of a file is its last modified one.  A copy equal to the one before it is no change.
    """
    copies = with_package_keys(members).groupBy("grp", "member_path", "package_date").agg(
        F.max_by("content", F.struct("modified_at", "content")).alias("content")
    )
    by_date = Window.partitionBy("grp", "member_path").orderBy("package_date")
    change = F.when(F.row_number().over(by_date) == 1, F.lit("added")).when(
        ~F.col("content").eqNullSafe(F.lag("content").over(by_date)), F.lit("changed")
    )
    return copies.select("grp", "member_path", "package_date", change.alias("change"), "content").filter("change is not null")


def landed_changes(landed: DataFrame, earlier: DataFrame) -> DataFrame:
    """All changes of the files that ``landed`` members touch; they replace what was known of these files.

    ``earlier`` holds the members that landed before.  Packages may land in any order, so a late one can
    turn another package's addition into a change.  Files that ``landed`` lacks are left alone.
    """
    return file_changes(landed.unionByName(_of_files(earlier, with_package_keys(landed)).select(landed.columns)))


def package_paths(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Each path that a daily package holds or its file list names.

    ``conflicting`` marks paths delivered more than once with different content.
    """
    name = paths.base_name("manifest_path")
    listed = lines.filter(name.contains(".incr.")).select(
        paths.archive_for_list(name).alias("archive_name"), F.col("article_file").alias("path"),
        F.lit(True).alias("listed"), F.lit(None).cast("string").alias("digest"),
    )
    delivered = members.filter("archive_name is not null").select(
        "archive_name", F.col("member_path").alias("path"), F.lit(False).alias("listed"),
        F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest"),
    )
    return listed.unionByName(delivered).groupBy("archive_name", "path").agg(
        F.bool_or("listed").alias("listed"),
        F.bool_or(~F.col("listed")).alias("delivered"),
        F.coalesce(F.min("digest") != F.max("digest"), F.lit(False)).alias("conflicting"),
    )


def package_audit(package_paths: DataFrame) -> DataFrame:
    """Per daily package: what its file list names against what it holds."""
    def number(condition: str) -> Column:
        return F.count_if(F.expr(f"path is not null and {condition}")).cast("long")

    return package_paths.groupBy("archive_name").agg(
        number("listed").alias("listed"),
        number("delivered").alias("delivered"),
        number("listed and not delivered").alias("missing"),
        number("delivered and not listed").alias("unlisted"),
        number("conflicting").alias("conflicting"),
        F.bool_or("listed").alias("has_list"),
    ).select(
        "archive_name", "listed", "delivered", "missing", "unlisted", "conflicting",
        (F.col("has_list") & (F.col("missing") == 0)).alias("complete"),
    )


def recovered_pmids(lines: DataFrame, members: DataFrame) -> DataFrame:
    """``(grp, article_file, accession_id, pmid)``: ids that articles give for themselves where their last line has none.

    Retracted articles are left out.  Only the files in question are read as XML.
    """
    keyed = manifest.with_lineage(lines)
    last = keyed.groupBy("grp", "article_file").agg(
        F.max_by(F.struct("pmid", "retracted", "accession_id"), manifest.order_key()).alias("line")
    )
    unnamed = last.filter("coalesce(line.pmid, 0) = 0 and line.retracted = 'no'").select(
        "grp", F.col("article_file").alias("member_path"), "line.accession_id"
    )
    files = archive_unpack(_of_files(members, unnamed)).select("grp", "member_path", xml.own_pmid(F.col("content")).alias("pmid"))
    return unnamed.join(files.filter("pmid is not null"), ["grp", "member_path"]).select(
        "grp", F.col("member_path").alias("article_file"), "accession_id", "pmid"
    )


def retired_files(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Unpacked files that should no longer be used: ``(grp, member_path, reason, manifest_path)``.

    The last line that names a file, in any licence group, decides: the article is ``retracted``, has ``moved`` to
    another group, or no line names it (``unlisted``).
    """
    last = manifest.with_lineage(lines).groupBy(F.col("article_file").alias("member_path")).agg(
        F.max_by(F.struct("retracted", "grp", "manifest_path"), manifest.order_key()).alias("line")
    )
    files = with_package_keys(members).select("grp", "member_path").distinct()
    reason = (
        F.when(F.col("line").isNull(), F.lit("unlisted"))
        .when(~F.col("line.retracted").eqNullSafe("no"), F.lit("retracted"))
        .when(~F.col("line.grp").eqNullSafe(F.col("grp")), F.lit("moved"))
    )
    return files.join(last, "member_path", "left").select("grp", "member_path", reason.alias("reason"), "line.manifest_path").filter("reason is not null")


def _fault() -> Column:
    """The first reason why a member is not a usable article file, else null."""
    root = xml.xml_root(F.col("content"))
    return (
        F.when(F.col("content") == "", F.lit("empty"))
        .when(~F.col("member_path").endswith(".xml"), F.lit("not_xml_name"))
        .when(root.isNull(), F.lit("malformed"))
        .when(root != "article", F.lit("not_article"))
    )


def member_quarantine(members: DataFrame) -> DataFrame:
    """Members that are not usable article files, with the first reason that applies."""
    return members.select("archive_name", "member_path", "member_bytes", _fault().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def usable_members(members: DataFrame) -> DataFrame:
    """Members that pass every quarantine check, each judged by itself."""
    return members.filter(_fault().isNull())


ARTICLE_GROUP = r"(?:^|/)oa_([^/]*)/xml/"


def collect_articles(merged: DataFrame, members: DataFrame) -> DataFrame:
    """Full text of every merged row with an article path; ``found`` says whether a file exists.

    Only members whose (group, path) some merged row needs are overlaid, so
    the content of the rest of the mirror never crosses the shuffle.
    """
    wanted = merged.filter(F.col("article_path").isNotNull()).select(
        "pmid", "article_path", F.regexp_extract("article_path", ARTICLE_GROUP, 1).alias("grp"),
        F.col("article_file").alias("member_path"),
    )
    keys = wanted.select("grp", "member_path").distinct()
    needed = with_package_keys(members).join(keys, ["grp", "member_path"], "left_semi")
    files = archive_unpack(needed.drop("grp", "package_date")).select(
        "grp", "member_path", "content", "member_bytes", F.lit(True).alias("_found")
    )
    return wanted.join(files, ["grp", "member_path"], "left").select(
        "pmid", "article_path", "content", "member_bytes", F.coalesce("_found", F.lit(False)).alias("found")
    )
