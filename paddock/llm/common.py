"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import materialize as materialize

#: Characters of text that one output batch of a Python stage covers, so that memory follows texts, not row counts.
BATCH_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``use``, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read where the plan is built and shipped to the tasks with the function that uses it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def text_slices(batches: Iterable[pa.RecordBatch], column: int = 1,
                limit: int = BATCH_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text, with the texts (NULL as empty)."""
    for batch in batches:
        start, total = 0, 0
        sizes = [n or 0 for n in pa.compute.binary_length(batch.column(column)).to_pylist()]
        for i, size in enumerate(sizes):
            total += size
            if total >= limit or i == len(sizes) - 1:
                part = batch.slice(start, i + 1 - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, total = i + 1, 0


def int_lists(chunks: list[bytes], width: int = 4) -> pa.ListArray:
    """One list<int32> value per packed array of little-endian 32-bit integers."""
    ends = [0]
    for chunk in chunks:
        ends.append(ends[-1] + len(chunk) // width)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(chunks))]))


class Memory:
    """Results by word, of bounded size: when the newer half is full it becomes the older half, and what is used again moves back."""

    #: Bytes that an entry takes besides its text, and for each character of it, about.
    ENTRY, CHARACTER = 200, 6

    def __init__(self, limit: int):
        """``limit`` is in bytes, for each half."""
        self.limit = limit
        self.size = 0
        self.recent: dict = {}
        self.older: dict = {}

    def missing(self, words: set) -> list:
        """The words without a result; those that have one can be read from ``recent`` until the next call."""
        size = lambda added: self.ENTRY * len(added) + self.CHARACTER * sum(map(len, added))
        new = words.difference(self.recent)
        more = size(new)
        if self.size + more > self.limit:
            self.older, self.recent, self.size, new = self.recent, {}, 0, words
            more = size(new)
        self.size += more
        # Not ``intersection``, which would go through the whole older half.
        self.recent.update({w: self.older[w] for w in new if w in self.older})
        return [w for w in new if w not in self.recent]
