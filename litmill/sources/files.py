"""Readers for the landed files themselves: CSV file lists, hit lists and query lists, and XML files.

Each gives the columns of the table that the jobs read, so a folder of raw files can stand in for it.
File lists and hit lists are read from a folder, whatever the names of the files in it.  For XML files and
query lists, paths may be folders, globs or lists of them.  There Spark takes names that start with ``_`` or
``.`` for hidden and skips them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.functions import text, xml
from litmill.sources.landed import read_csv_files, read_xml_files

# Header names of a file list and the columns they become.
FILE_LIST_COLUMNS = {
    "Article File": "article_file",
    "Article Citation": "article_citation",
    "AccessionID": "accession_id",
    "LastUpdated (YYYY-MM-DD HH:MM:SS)": "last_updated",
    "PMID": "pmid",
    "License": "license",
    "Retracted": "retracted",
}


def _plain(name: str) -> Column:
    """A path or file name as it is on disk; Spark gives it with spaces and other characters escaped."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_file_lists(spark: SparkSession, folder: str, known_as: str | None = None) -> DataFrame:
    """Lines of all CSV file lists below ``folder``, aligned by the names in each file's own header.

    ``manifest_path`` is the path of the file, with ``known_as`` in the place of ``folder`` if it is given.  A column
    that a file lacks is null in its lines.  A file that is not valid UTF-8 stops the job.
    """
    lines = read_csv_files(spark, folder, list(FILE_LIST_COLUMNS))
    typed = {"last_updated": "timestamp", "pmid": "long"}
    columns = [F.col(f"`{n}`").try_cast(typed.get(c, "string")).alias(c) for n, c in FILE_LIST_COLUMNS.items()]
    base = (folder if known_as is None else known_as).rstrip("/") + "/"
    return lines.select(F.concat(F.lit(base), "file").alias("manifest_path"), "line_no", *columns, "landed_at")


def _whole_files(spark: SparkSession, path: str | list[str], folder: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(F.concat(F.lit(folder), _plain("_metadata.file_name")).alias("file_name"), "value")


def read_hit_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` of all saved id lists below ``folder``; ``line`` is the first column, under any header."""
    lines = read_csv_files(spark, folder)
    return lines.select(F.col("file").alias("file_name"), "line_no", F.coalesce("first_cell", F.lit("")).alias("line"))


def read_responses(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(file_name, xml)`` of saved search responses."""
    return _whole_files(spark, path, "esearch/").withColumnRenamed("value", "xml")


def read_article_sets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(set_name, set_bytes, xml)`` of fetched article sets."""
    return spark.read.text(path, wholetext=True).select(
        F.regexp_replace(_plain("_metadata.file_name"), r"\.xml$", "").alias("set_name"),
        F.col("_metadata.file_size").alias("set_bytes"), F.col("value").alias("xml"),
    )


def read_queries(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(query, slug)`` of a CSV with a header line whose first column holds the queries, whatever its name."""
    rows = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    named = rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))).select(F.col("c0").alias("query")).filter(F.trim("query") != "").distinct()
    return named.withColumn("slug", text.slug(F.col("query")))


def read_work_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, kind, bytes, xml, well_formed, records)`` of every XML file below a work folder, whatever its name.

    The folder that a file lies in tells its ``kind``: search responses in ``esearch``, fetched article sets in
    ``efetch``, and the vocabulary in ``vocabulary``; it is null elsewhere.  A file that isn't valid UTF-8 has
    no ``xml`` and counts as malformed.  Malformed files have no records.
    """
    kinds = {"esearch": "response", "efetch": "article_set", "vocabulary": "vocabulary"}
    top = F.substring_index("file", "/", 1)
    kind = F.coalesce(*(F.when(top == name, F.lit(kind)) for name, kind in kinds.items()))
    read = read_xml_files(spark, folder).select(
        F.col("file").alias("path"), kind.alias("kind"), F.octet_length("content").cast("long").alias("bytes"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("xml"),
    )
    counted = read.withColumn("records", xml.records_in(F.col("xml"), F.col("kind")))
    return counted.select("path", "kind", "bytes", "xml", F.col("records").isNotNull().alias("well_formed"), F.coalesce("records", F.lit(0)).alias("records"))
