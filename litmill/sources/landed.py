"""Spark data sources for landed CSV and XML files, read as they are on disk.

Unlike Spark's own readers they keep files whose names start with ``_`` or ``.``.  CSV columns
are found by the header of each file, quoted line breaks are read, and a file that isn't valid UTF-8
stops the job by name.  Files are dealt to tasks by size and streamed in batches.
"""

from __future__ import annotations

import csv
import io
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Bytes and files that one task reads, about.
TASK_BYTES = 32 << 20
TASK_FILES = 1000
BATCH_ROWS = 4096
# Bytes of whole files that are sent to Spark together, about.
BATCH_BYTES = 4 << 20
_FIRST = "first_cell"


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path in it."""
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", uri))
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), os.path.abspath(uri))


class _Files(InputPartition):
    def __init__(self, files: list[tuple[str, int]]):
        super().__init__(files)


def _dealt(folder: str, ending: str) -> list[InputPartition]:
    """The files below ``folder`` with that ending, dealt to tasks: name in the folder and time of the last change."""
    filesystem, base = storage(folder)
    found = [f for f in filesystem.get_file_info(fs.FileSelector(base, recursive=True)) if f.is_file and f.path.endswith(ending)]
    tasks: list[list[tuple[str, int]]] = [[]]
    size = 0
    for f in sorted(found, key=lambda f: f.path):
        if tasks[-1] and (size + f.size > TASK_BYTES or len(tasks[-1]) == TASK_FILES):
            tasks.append([])
            size = 0
        tasks[-1].append((os.path.relpath(f.path, base), (f.mtime_ns or 0) // 1000))
        size += f.size
    return [_Files(files) for files in tasks]


class _Reader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns

    def partitions(self) -> list[InputPartition]:
        return _dealt(self.folder, ".csv")

    def _records(self, name: str) -> Iterator[list[str | None]]:
        filesystem, base = storage(self.folder)
        csv.field_size_limit(1 << 30)
        with filesystem.open_input_stream(f"{base}/{name}", compression=None) as raw:
            rows = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
            if self.columns == [_FIRST]:
                places = [0]
            else:
                header = next(rows, [])
                places = [header.index(c) if c in header else 1 << 30 for c in self.columns]
            for row in rows:
                # An empty cell is null, as is one that the row is too short for.
                yield [row[p] or None if p < len(row) else None for p in places]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("landed_at", pa.timestamp("us", "UTC")), *((c, pa.string()) for c in self.columns)])
        for name, landed in partition.value:
            first = 1 if self.columns == [_FIRST] else 2
            held: list[list] = []
            try:
                for line_no, cells in enumerate(self._records(name), first):
                    held.append([name, line_no, landed, *cells])
                    if len(held) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held = []
            except (UnicodeDecodeError, csv.Error) as e:
                raise ValueError(f"{self.folder}/{name} is not a valid UTF-8 CSV file: {e}") from e
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


class CsvFiles(DataSource):
    """All ``.csv`` files below ``folder``; ``columns`` holds the wanted header names, parted by line breaks."""

    @classmethod
    def name(cls) -> str:
        return "landed_csv"

    def _columns(self) -> list[str]:
        return self.options["columns"].split("\n")

    def schema(self) -> str:
        return ", ".join(["file string", "line_no long", "landed_at timestamp", *(f"`{c}` string" for c in self._columns())])

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["folder"], self._columns())


def read_csv_files(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """``file, line_no, landed_at`` and the named ``columns`` of every CSV file below ``folder``.

    ``file`` is relative to ``folder``, and ``line_no`` counts the file's records, its header being 1.
    A column that a file lacks is null in its rows.  Without ``columns``, ``first_cell`` is the
    first cell of every record, headers included.
    """
    spark.dataSource.register(CsvFiles)
    return spark.read.format("landed_csv").option("folder", folder).option("columns", "\n".join(columns or [_FIRST])).load()


class _WholeReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        return _dealt(self.folder, ".xml")

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        filesystem, base = storage(self.folder)
        names: list[str] = []
        held: list[bytes] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(held, pa.binary())], names=["file", "content"])

        for name, _ in partition.value:
            with filesystem.open_input_stream(f"{base}/{name}", compression=None) as raw:
                names.append(name)
                held.append(raw.read())
            if sum(map(len, held)) > BATCH_BYTES:
                yield batch()
                names, held = [], []
        if held:
            yield batch()


class XmlFiles(DataSource):
    """All ``.xml`` files below ``folder``, each a row."""

    @classmethod
    def name(cls) -> str:
        return "landed_xml"

    def schema(self) -> str:
        return "file string, content binary"

    def reader(self, schema) -> DataSourceReader:
        return _WholeReader(self.options["folder"])


def read_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, content)`` of every XML file below ``folder``, as bytes; ``file`` is relative to it."""
    spark.dataSource.register(XmlFiles)
    return spark.read.format("landed_xml").option("folder", folder).load()
