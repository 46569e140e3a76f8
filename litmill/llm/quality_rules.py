"""Keep documents that read more like trusted text than like the raw corpus.

Two multinomials over hashed character n-grams are counted: one from trusted
documents, one from the whole corpus.  A document's score is the mean
log-likelihood ratio of its n-grams, so long and short texts compare alike,
and every document is held against the same threshold.  All n-grams of every
word count, so noise shows wherever it stands in a word, in any language.

Before that, documents that are very short or mostly repeat themselves fail.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an n-gram; a shorter word is one n-gram.
NGRAM = 3
# Up to so many ids of trusted documents are sent to every task, so that no text is shuffled; more are joined by a shuffle.
BROADCAST_IDS = 5_000_000
# Counters that n-grams are hashed to; a power of two.
BUCKETS = 1 << 14
# Mean log-likelihood ratio per n-gram below which a document goes.
LEAST_SCORE = -0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
_WINDOW = 8
_GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The runs of characters other than space and tab to carriage return; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def _wide(word: Column) -> Column:
    """``word`` with four bytes a character, so that each n-gram is found without reading from the start."""
    return F.encode(word, "UTF-32")


def _starts(wide: Column) -> Column:
    """Where the n-grams of a wide word start."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(wide) - (4 * NGRAM - 1), F.lit(1)), F.lit(4))


def _bucket(wide: Column, at: Column) -> Column:
    return F.xxhash64(F.substring(wide, at, F.lit(4 * NGRAM))).bitwiseAND(F.lit(BUCKETS - 1).cast("long"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight that is found twice or more in the same array."""
    names = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.when(F.size(words) < _WINDOW, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.size(words) - _WINDOW + 1))
    runs = _let(names, lambda n: F.transform(starts, lambda i: F.xxhash64(F.slice(n, i, _WINDOW))))

    def covered(runs: Column) -> Column:
        # Equal runs are neighbours once sorted; what is left is where they start, in order.
        ordered = F.array_sort(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        twice = _let(ordered, lambda o: F.filter(o, lambda x, i: (
            x["run"].eqNullSafe(F.get(o, i - 1)["run"]) | x["run"].eqNullSafe(F.get(o, i + 1)["run"])
        )))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(_WINDOW)))), F.lit(0), lambda a, b: a + b
        ))

    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket the log of its share in trusted documents over its share in all, smoothed by one.

    ``trusted`` holds the ``doc_id`` of the trusted documents, which all count.  All documents count for the raw
    corpus.  Without trusted words every ratio is 0.
    """
    chosen = trusted.filter("doc_id is not null").select("doc_id").distinct().withColumn("trusted", F.lit(1))
    few = chosen.count() <= BROADCAST_IDS
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen) if few else chosen, "doc_id", "left")
    # A word is cut into n-grams once, however often it stands in the corpus.
    words = texts.select(F.explode(words_of(F.col("text"))).alias("word"), "trusted").groupBy("word").agg(
        F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw")
    )
    wide = _wide(F.col("word"))
    counts = words.select(F.explode(F.transform(_starts(wide), lambda at: _bucket(wide, at))).alias("bucket"), "target", "raw").groupBy("bucket").agg(
        F.sum("target").alias("target"), F.sum("raw").alias("raw")
    ).collect()
    target, raw = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        target[row["bucket"]] += row["target"]
        raw[row["bucket"]] += row["raw"]
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(raw)) - math.log(sum(target))
    return [math.log(t) - math.log(r) + shift for t, r in zip(target, raw)]


def judged(documents: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``documents`` with ``quality``: a struct of what was measured, ``base_failed``, ``score`` and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows get equal
    verdicts.  An existing column ``quality`` is replaced.
    """
    ratios = F.from_json(F.lit(json.dumps(log_ratios(documents, trusted))), "array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        wide = F.transform(words, _wide)
        total = F.aggregate(wide, F.lit(0.0), lambda sum_, w: F.aggregate(_starts(w), sum_, lambda part, at: part + F.get(ratios, _bucket(w, at))))
        n_ngrams = F.aggregate(wide, F.lit(0).cast("long"), lambda n, w: n + F.greatest(F.octet_length(w) / 4 - (NGRAM - 1), F.lit(1)).cast("long"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.when(F.size(words) > 0, total / n_ngrams).otherwise(0.0).alias("score"),
        )

    def verdict(q: Column) -> Column:
        failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
        return F.struct(*(q[c].alias(c) for c in MEASURES), failed.alias("base_failed"), (~failed & (q["score"] >= least_score)).alias("kept"))

    # One expression, so that a filter on the verdict measures each text once.
    return documents.withColumn("quality", _let(_let(words_of(F.col("text")), measured), verdict))
