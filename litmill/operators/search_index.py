"""A stored search index of documents that grows without being rebuilt.

The index is a folder of segments.  A segment holds the postings ``(term, pmid)``
of some documents, in one part per bucket of terms and sorted by term, and the
documents themselves as ``(pmid, digest)``.  Adding records writes a segment of those
that are new or differ from the copy indexed before; postings of older copies are
skipped when searching.  Searches read only the buckets that their terms are in.

A list of segments is published last and never replaced, so a search sees the index
before an update or after it.  What a stopped update has written is on no list,
and running it again gives the same index.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.functions import text, xml
from litmill.operators import search
from litmill.sources.sinks import is_complete

BUCKETS = 32
_LISTS = "number long, buckets int, segments array<string>"
# Documents without a term leave no postings, from which Spark could tell the columns.
_PARTS = {"documents": "pmid long, digest binary", "postings": "pmid long, term string, bucket int"}


class SearchIndex:
    """The index in folder ``path``, which need not exist yet.

    ``buckets`` counts for a new index only.  One update may run at a time, beside any number of searches.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.number, self.segments = 0, []
        if is_complete(spark, f"{self.path}/lists"):
            last = spark.read.schema(_LISTS).json(f"{self.path}/lists").orderBy(F.desc("number")).first()
            self.number, self.buckets, self.segments = last["number"], last["buckets"], list(last["segments"])

    def _bucket(self, term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(self.buckets)).cast("int")

    def _read(self, segment: str, part: str) -> DataFrame:
        return self.spark.read.schema(_PARTS[part]).parquet(f"{self.path}/{segment}/{part}")

    def _write(self, documents: DataFrame, postings: DataFrame) -> str:
        segment = f"segment-{uuid.uuid4().hex}"
        documents.write.parquet(f"{self.path}/{segment}/documents")
        # Small buckets share a task and large ones are split, so a common term needs no task of its own.
        placed = postings.withColumn("bucket", self._bucket(F.col("term"))).hint("rebalance", "bucket")
        placed.sortWithinPartitions("bucket", "term").write.partitionBy("bucket").parquet(f"{self.path}/{segment}/postings")
        return segment

    def _publish(self, segments: list[str]) -> None:
        self.number, self.segments = self.number + 1, segments
        row = self.spark.createDataFrame([(self.number, self.buckets, segments)], _LISTS)
        row.coalesce(1).write.mode("append").json(f"{self.path}/lists")

    def _later(self, place: int) -> DataFrame | None:
        """Ids in segments after that at ``place``, whose copies replace those in it."""
        later = [self._read(s, "documents").select("pmid") for s in self.segments[place + 1 :]]
        return reduce(DataFrame.union, later) if later else None

    def _current(self, part: str) -> DataFrame:
        """Rows of ``documents`` or ``postings`` that no later segment replaces."""
        parts = []
        for place, segment in enumerate(self.segments):
            rows, later = self._read(segment, part), self._later(place)
            parts.append(rows if later is None else rows.join(later, "pmid", "left_anti"))
        return reduce(DataFrame.unionByName, parts)

    def add(self, records: DataFrame) -> int:
        """Index ``pmid, title, abstract``, one row per pmid; return how many were new or changed.

        Records equal to their indexed copy are left out, so adding the same again changes nothing.  Rows
        without a pmid are ignored.
        """
        whole = text.document_text("title", "abstract")
        records = records.filter("pmid is not null").withColumn("digest", F.unhex(F.md5(whole)))
        if self.segments:
            records = records.join(self._current("documents"), ["pmid", "digest"], "left_anti")
        documents = records.select("pmid", "digest")
        segment = self._write(documents, search.document_terms(records))
        added = self._read(segment, "documents").count()
        if added:
            self._publish([*self.segments, segment])
        return added

    def merge(self) -> None:
        """Rewrite all segments as one, so that searches need not look for replaced copies."""
        if len(self.segments) > 1:
            self._publish([self._write(self._current("documents"), self._current("postings").select("pmid", "term"))])

    def postings(self, terms: DataFrame) -> DataFrame:
        """``(pmid, term)`` of the buckets that ``terms`` are in, one row for each ``term`` of a document."""
        wanted = [r[0] for r in terms.select(self._bucket(F.col("term"))).distinct().collect()]
        if not self.segments or not wanted:
            return self.spark.createDataFrame([], "pmid long, term string")
        return self._current("postings").filter(F.col("bucket").isin(wanted)).select("pmid", "term")

    def search(self, clauses: DataFrame) -> DataFrame:
        """``(query, pmid)`` of all documents that satisfy ``(query, clauses)``; see :mod:`litmill.operators.search`."""
        clauses = search.materialize(clauses)
        terms = clauses.select(F.explode(F.flatten(F.flatten("clauses"))).alias("term"))
        return search.match_clauses(self.postings(terms), clauses)


def fetched_records(first_seen: DataFrame) -> DataFrame:
    """``pmid, title, abstract`` of stored articles ``pmid, article_xml``."""
    return first_seen.select("pmid", xml.citation(F.col("article_xml")).alias("c")).select("pmid", "c.*")
