"""Byte-level BPE: texts to ids by ranked merges, and back by joining the bytes of the ids.

A text is cut into words by the vocabulary's pattern, and each distinct word is
encoded by itself.  It starts as its bytes; then the neighbours that form the
token of lowest rank are merged, again and again, until no two of them form a
token.  Ids are ranks.

Common words are encoded in Spark by a fold over their bytes, each with the ranks
of the tokens that occur in it.  The fold takes about 0.2 ms a word, so the many words that
occur a few times only are merged in the tasks that read the texts, all distinct
ones of a batch at once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmill.llm.arrays import lists, slices
from litmill.llm.common_words import common_words

# How texts are cut into words unless another pattern is given.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Common words that the fold encodes, and the longest of them in bytes.
COMMON = 20_000
LONGEST_COMMON = 64
# Pieces of text whose ids a task remembers.
MEMORY_PIECES = 50_000
# Bytes of text that are encoded at once, about: merging takes some 100 times their space.
BATCH_BYTES = 1 << 18
_NONE = 1 << 30


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by rank, and the pattern that cuts texts into words."""

    tokens: tuple[bytes, ...]
    pattern: str = PATTERN

    @staticmethod
    def read(path: str, pattern: str = PATTERN) -> Vocabulary:
        """A file with a base64 token and its rank on each line; ranks count from 0 without a gap."""
        with open(path, "rb") as file:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        return Vocabulary(tuple(ranks[i] for i in range(len(ranks))), pattern)

    def __reduce__(self):
        return Vocabulary, (self.tokens, self.pattern)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def of_byte(self) -> np.ndarray:
        """The id of each single byte."""
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each pair of tokens that together form a token, as left * 2**32 + right in order, and the id they form."""
        found = {}
        for token, rank in self.ranks.items():
            for at in range(1, len(token)):
                left, right = self.ranks.get(token[:at]), self.ranks.get(token[at:])
                if left is not None and right is not None:
                    found[(left << 32) + right] = rank
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int64)

    @cached_property
    def words(self) -> regex.Pattern:
        return regex.compile(self.pattern)


def fold_merges(word: Column, ranks: Column) -> Column:
    """The ids of a word given as bytes; ``ranks`` maps the tokens that occur in it to their ids."""
    def let(value: Column, body) -> Column:
        return F.element_at(F.transform(F.array(value), body), 1)

    def rank(left: Column, right: Column) -> Column:
        return F.coalesce(F.try_element_at(ranks, F.concat(left, right)), F.lit(_NONE))

    def merge(parts: Column, _: Column) -> Column:
        found = F.zip_with(F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts) - 1), rank)
        return F.when(F.size(parts) < 2, parts).otherwise(let(found, lambda r: let(F.array_min(r), lambda least: F.when(least == _NONE, parts).otherwise(
            let(F.array_position(r, least).cast("int"), lambda at: F.concat(
                F.slice(parts, 1, at - 1), F.array(F.concat(F.get(parts, at - 1), F.get(parts, at))), F.slice(parts, at + 2, F.size(parts))
            ))
        ))))

    single = F.transform(F.sequence(F.lit(1), F.octet_length(word)), lambda i: F.substring(word, i, F.lit(1)))
    return F.transform(F.aggregate(single, single, merge), lambda part: F.try_element_at(ranks, part))


def folded(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word, ids`` for each distinct, non-empty ``word``.

    A word meets the tokens that occur in it by a join, so no plan holds the vocabulary.
    """
    tokens = words.sparkSession.createDataFrame([(bytearray(t), rank) for rank, t in enumerate(vocabulary.tokens)], "token binary, rank int")
    size = F.octet_length("bytes")
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda at: F.transform(
        F.sequence(F.lit(1), size - at + 1), lambda length: F.substring("bytes", at, length))))
    words = words.select("word", F.encode("word", "utf-8").alias("bytes")).distinct()
    found = words.select("word", "bytes", F.explode(F.array_distinct(pieces)).alias("token")).join(tokens, "token")
    ranks = found.groupBy("word", "bytes").agg(F.map_from_entries(F.collect_list(F.struct("token", "rank"))).alias("ranks"))
    return ranks.select("word", fold_merges(F.col("bytes"), F.col("ranks")).alias("ids"))


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of many words at once, as 32-bit integers: each round merges the pairs of lowest rank in every word."""
    keys, formed = vocabulary.pairs
    ids = vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    of = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done_ids, done_of = [], []
    while len(ids):
        pair = (ids[:-1] << 32) + ids[1:]
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        rank = np.where((keys[at] == pair) & (of[1:] == of[:-1]), formed[at], _NONE)
        rank = np.append(rank, _NONE)
        first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(of))))
        merges = (rank == least) & (rank < _NONE)
        # Of pairs that overlap, as in a run of one letter, every second one is merged.
        place = np.arange(len(ids))
        merges &= (place - np.maximum.accumulate(np.where(merges, -1, place)) - 1) % 2 == 0
        ids[merges] = rank[merges]
        keep = np.concatenate([[True], ~merges[:-1]])
        over = least == _NONE
        done_ids.append(ids[over])
        done_of.append(of[over])
        keep &= ~over
        ids, of = ids[keep], of[keep]
    ids, of = np.concatenate([*done_ids, ids]), np.concatenate([*done_of, of])
    flat = ids[np.argsort(of, kind="stable")].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(np.bincount(of, minlength=len(words)))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class _Encoder:
    """Encodes texts in one task and remembers the ids of the pieces it has seen."""

    # Where single spaces alone part words, a text can be cut at them: a word takes the space before it.
    _RUN = re.compile(r"\s\s")

    def __init__(self, vocabulary: Vocabulary, common: dict[str, bytes]):
        self.vocabulary, self.common, self.words, self.seen = vocabulary, common, dict(common), {}

    def _pieces(self, text: str) -> list[str]:
        if self.vocabulary.pattern != PATTERN or self._RUN.search(text):
            return self.vocabulary.words.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + r for r in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if len(self.seen) > MEMORY_PIECES:
            self.seen.clear()
            self.words = dict(self.common)
        pieces = [self._pieces(t) for t in texts]
        new = {p: self.vocabulary.words.findall(p) for p in set().union(*pieces) if p not in self.seen}
        unknown = list({w for words in new.values() for w in words if w not in self.words})
        if unknown:
            self.words.update(zip(unknown, merge_words([w.encode() for w in unknown], self.vocabulary)))
        for piece, words in new.items():
            self.seen[piece] = self.words[words[0]] if len(words) == 1 else b"".join([self.words[w] for w in words])
        return [b"".join(map(self.seen.__getitem__, p)) for p in pieces]


def encoded(documents: DataFrame, vocabulary: Vocabulary, sampled: DataFrame | None = None, check: bool = False) -> DataFrame:
    """``documents`` with ``ids``, the array of token ids of ``text``.

    There are no special tokens; their strings in a text are ordinary text.
    Null and empty texts have no ids.  An existing column ``ids`` is replaced.
    Rows keep their order.  Common words are looked for in ``sampled``, if given:
    the same texts in a form that takes less work to read.

    With ``check``, the ids are decoded again in the same task, and ``round_trip``
    tells whether that gives the bytes of the text (none for null).  An existing column ``round_trip`` is replaced.
    """
    documents = documents.drop("ids", "round_trip") if check else documents.drop("ids")
    spark = documents.sparkSession
    first = spark.sparkContext.broadcast(vocabulary)
    words = common_words(documents if sampled is None else sampled, vocabulary.words.findall, COMMON).filter(F.octet_length("word") <= LONGEST_COMMON)
    # Spread again, as the fold takes time and not space.
    ids = folded(words.repartition(spark.sparkContext.defaultParallelism), vocabulary).toArrow()
    common = spark.sparkContext.broadcast({w: np.array(i, np.int32).tobytes() for w, i in zip(ids.column("word").to_pylist(), ids.column("ids").to_pylist())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(first.value, common.value)
        decode = _decoder(first.value)
        for batch in batches:
            for part in slices(batch, limit=BATCH_BYTES):
                found = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ids = lists(np.frombuffer(b"".join(found), np.int32), [len(f) // 4 for f in found], pa.int32())
                out = part.append_column("ids", ids)
                if check:
                    text = pc.fill_null(part.column("text").cast(pa.binary()), b"")
                    out = out.append_column("round_trip", pc.equal(decode(ids), text))
                yield out

    result = documents.withColumn("ids", F.array().cast("array<int>"))
    return documents.mapInArrow(encode, (result.withColumn("round_trip", F.lit(None).cast("boolean")) if check else result).schema)


def _decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """A function from arrays of ids to the bytes that they stand for."""
    table = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    sizes = np.array([len(t) for t in vocabulary.tokens], np.int64)
    places = np.cumsum(sizes) - sizes

    def join(row: np.ndarray) -> bytes:
        size = sizes[row]
        # Where each byte stands in the table: its token's place and its own in the token.
        shift = np.repeat(places[row] - (np.cumsum(size) - size), size)
        return table[shift + np.arange(len(shift))].tobytes()

    def join_all(column: pa.Array) -> pa.Array:
        values, at = column.values.to_numpy(), column.offsets.to_numpy()
        return pa.array([join(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return join_all


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of ids stands for."""
    decode = _decoder(vocabulary)
    return F.arrow_udf(lambda column: decode(column), "binary")(ids)
