"""From a document table to token ids for training, in five stages.

Each stage takes all that the one before kept.  Its result is written as Parquet
in the shared work folder, so a stage can be read, checked or run again alone.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.llm import byte_bpe, mixing, ngram_join, quality_rules, repeats
from litmill.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; rows of high labelled quality are the trusted text."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return quality_rules.judged(rows, trusted).filter("quality.kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id.

    Rows equal in id and text are one document, of which one row stays.  A row
    without an id stays only if no row of its group has one.
    """
    # Ids may be missing or shared, so rows are grouped by a name made from id and text.
    rows = docs.withColumn("_name", F.xxhash64("doc_id", "text"))
    found = ngram_join.similar_documents(rows.select(F.col("_name").alias("doc_id"), "text"), width=5, percent=80)
    groups = found.select(F.col("doc_id").alias("_name"), "component_id").distinct()
    first = groups.join(rows.select("_name", "doc_id").distinct(), "_name").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_name")).alias("first")
    )
    return rows.dropDuplicates(["_name"]).join(first.select("first._name"), "_name", "left_semi").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take strings of 200 bytes or more that occur twice or more out of all texts."""
    cut = repeats.cut_repeats(docs, threshold=200)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted by ``position``, by which sources mix by the square root of their size from the start."""
    weights = {source: n**0.5 for source, n in mixing.source_counts(docs).items()}
    if not weights:
        return docs.withColumn("position", F.lit(0).cast("long"))
    position = F.col("slot") * mixing.BLOCK_ROWS + F.col("place")
    return mixing.mixed(docs, weights).withColumn("position", position).drop("block", "slot", "place").orderBy("position")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order all documents so that sources mix from the start."""
    return in_mixed_order(docs).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, and decode the ids again to see that nothing is lost.

    Spark reads files in an order of its own, so rows are put in the mixed order
    again and carry their ``position``: sort by it after reading the result.
    """
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = docs.select("doc_id", "source", "text")
    # Checked where they are encoded, so that a task needs one Python process and not two.
    ids = byte_bpe.encoded(in_mixed_order(texts), vocabulary, sampled=texts, check=True)
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", "round_trip", "position")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_passages),
    ("source mix", mix_sources),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
