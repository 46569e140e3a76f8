"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.llm import (
    byte_bpe, classifier, conversations, lexical_search, mixing, ngram_join, passages, quality_rules, repeats, sharding, token_counts,
)
from litmill.llm.numbering import numbered


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by a Jaccard index of 0.85 or more on four-word shingles."""
    return ngram_join.similar_documents(_documents(spark, folder), width=4, percent=85)


def _kept_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))):
            data, runs = (text or "").encode(), repeats.merged(spans)
            kept = repeats.without(data, runs)
            out.append((doc_id, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()])],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice or more."""
    return repeats.find_repeats(_documents(spark, folder).select("doc_id", "text"), 200).mapInArrow(
        _kept_digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def longest_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged conversation that no other log continues, as one text."""
    return conversations.rendered(conversations.longest_logs(spark.read.parquet(f"{folder}/conversations.parquet")))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards, and where they go when one is added."""
    tree = sharding.Tree.even(regions=3, racks=2, shards=4)
    rows = _documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
        sharding.shard_of(F.col("doc_id"), tree.grown()).alias("grown_shard"),
    )
    placed = numbered(rows, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order of all documents that mixes the sources by the square root of their size."""
    rows = _documents(spark, folder).select("doc_id", "source")
    return mixing.mixed(rows, {s: n**0.5 for s, n in mixing.source_counts(rows).items()})


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    return quality_rules.judged(_documents(spark, folder).select("doc_id", "text"), trusted).select(
        "doc_id", *(f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of high quality, learned from two thirds of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    documents = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    model = classifier.train(classifier.training_rows(documents, labels, "quality"))
    return classifier.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they are more than a context of 2048."""
    counts = token_counts.token_counts(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def _id_digest(ids: pa.Array) -> pa.Array:
    at, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
    return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(at[:-1], at[1:])])


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of each document and of the bytes decoded from them."""
    vocabulary = byte_bpe.Vocabulary.read(_tokenizer("byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encoded(_documents(spark, folder).select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.arrow_udf(_id_digest, "string")("ids").alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def words_without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that earlier ones hold."""
    rows = passages.earlier_passages(_documents(spark, folder), 50)
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Words stand between the end of one passage and the start of the next.
    begins, ends = F.concat(F.array(F.lit(0)), "ends"), F.concat("starts", F.array(F.col("n_words").cast("int")))
    kept = F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice("words", a + 1, b - a)))
    return rows.withColumn("words", words).withColumn("kept", kept).select(
        "doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"), F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256")
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item."""
    return lexical_search.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), 50)
