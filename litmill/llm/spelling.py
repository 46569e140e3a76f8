"""Group spelling variants: words one edit apart, found by sorting their rotations.

A word is closed by a terminator and turned so that one character comes last:
``cat$`` gives ``at$c``, ``t$ca`` and ``$cat``.  Words that differ in that character
alone share everything before it, and a word that lacks it is that beginning
itself.  So every pair one replacement, insertion or deletion apart meets in one
group of rotations with the same beginning.  A group holds one word for each
character of the alphabet, and one that ends early, however large the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.llm.arrays import slices
from litmill.session import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")
# Closes a word; never a letter.
TERMINATOR = "$"
# Distinct words that a task counts before it hands them on.
_HELD_WORDS = 100_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    found: Counter[str] = Counter()
    for part in (p for batch in batches for p in slices(batch)):
        for text in pc.ascii_lower(part.column("text")):
            found.update(LETTERS.findall(text.as_py() or ""))
            if len(found) > _HELD_WORDS:
                yield flushed()
                found.clear()
    yield flushed()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, A-Z lower-cased."""
    return documents.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``start, last, word, n``: rotations with one character, or none, after ``start``.

    Deleting either of two equal neighbours gives the same word, so only the first
    of them has ``leads`` set and meets the shorter word.
    """
    word, size = F.col("word"), F.length("word")

    def part(begin, end):
        return F.substring(word, begin + 1, end - begin)

    def rotation(at, last, leads):
        # The characters after place ``at`` (and ``last``, which is skipped), the terminator, then those before it.
        start = F.concat(part(at + F.length(last), size), F.lit(TERMINATOR), part(F.lit(0), at))
        return F.struct(start.alias("start"), last.alias("last"), leads.alias("leads"))

    places = F.sequence(F.lit(0), size - 1)
    one_last = F.transform(places, lambda i: rotation(i, part(i, i + 1), (i == 0) | (part(i - 1, i) != part(i, i + 1))))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: rotation(i, F.lit(""), F.lit(True)))
    return words.select("word", "n", F.explode(F.concat(one_last, whole)).alias("r")).select("r.*", "word", "n")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, nearest``: the number of words one edit away, and the most frequent of them.

    ``nearest`` is ``(less, word)`` with ``less`` = -n, so ties go to the first
    word in code-point order.  Words without a neighbour are left out.
    """
    groups = _rotations(words).groupBy("start").agg(F.collect_list(F.struct("last", "leads", "word", "n")).alias("members"))
    members = F.col("members")

    def others(m):
        # Two replacements of a character, or a word with it and the one without.
        near = F.filter(members, lambda o: (o["last"] != m["last"]) & F.when((o["last"] == "") | (m["last"] == ""), o["leads"] & m["leads"]).otherwise(True))
        return F.struct(m["word"].alias("word"), F.transform(near, lambda o: F.struct((-o["n"]).alias("less"), o["word"].alias("word"))).alias("near"))

    found = groups.filter(F.size(members) > 1).select(F.inline(F.transform(members, others))).filter(F.size("near") > 0)
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("nearest"))


def _followed(links: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, root``: where each chain of links ends.

    Every pass doubles the steps taken.  Counts at least double along a chain, so
    chains are short and a few passes do.
    """
    links = stored(links, "spelling-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-links")
        links = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return links


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``word, n``.

    ``form`` is the most frequent word one edit away if it is ``times`` as frequent
    as the word or more, else null.  ``root`` is where following forms ends: the word itself
    if it has none.  ``times`` is 2 or more, so that counts grow and no chain turns back.
    Other columns are ignored; rows without a word or count are left out, equal words
    count together, and an empty table gives none.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    words = stored(words.filter("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "spelling-words")
    form_n = -F.col("nearest.less")
    known = form_n >= times * F.col("n")
    found = stored(words.join(neighbours(words), "word", "left").select(
        "word", F.when(known, F.col("nearest.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(known, form_n).alias("form_n")), "spelling-forms")
    roots = _followed(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Variants among the words of all texts with ``shortest`` letters and ``least`` occurrences or more.

    See :func:`variants` for the columns.  A null or empty text has no words, texts are read whole
    whatever their length, and every row counts, repeated ones too.
    """
    return variants(word_counts(documents).filter((F.length("word") >= shortest) & (F.col("n") >= least)))
