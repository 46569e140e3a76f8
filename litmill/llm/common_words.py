"""The words that make up most of a corpus, so that they need to be worked out once only."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents that common words are looked for in, about.
SAMPLE_DOCUMENTS = 10_000


def common_words(documents: DataFrame, split: Callable[[str], list[str]], most: int) -> DataFrame:
    """``word``: up to ``most`` frequent words of a sample of the texts, cut by ``split``.

    Results never depend on the sample: other words take a longer way to the
    same outcome.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(split(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    total = documents.count()
    sample = documents.select("text").sample(min(1.0, SAMPLE_DOCUMENTS / total), seed=1) if total else documents.select("text")
    counted = sample.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter("n > 1").orderBy(F.desc("n"), "word").limit(most).select("word")
