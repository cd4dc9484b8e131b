"""Finding test items inside training documents with suffix arrays.

The documents are read in shards. For each shard the word positions are sorted
by the words that follow them, which makes a suffix array, and every suffix of
every test item is looked up in it by binary search. Finds that follow each
other in both texts are joined into the longest verbatim matches, with their
places in both texts.

Texts that repeat themselves cost no more than others: a passage that stands
several times in an item is looked up once and matched at its first place, so
an item and a text give at most one find per word of the text.

Words that no test item uses can't be part of a match. A suffix that meets one
too early is left out of the array; this drops no match.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import materialize, text_slices

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space; other characters belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Bytes of test text that are searched for at once, and that the driver holds; more items take more passes.
BLOCK_BYTES = 16_000_000
MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])
MATCHES = "array<struct<item_id: string, item_word: int, doc_word: int, n_words: int>>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class TestItems:
    """The suffixes of a block of test items, ready to be looked up."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        self.names = [name for name, _ in texts]
        self.codes = {w: i + 1 for i, w in enumerate(sorted({w for _, words in texts for w in words}))}
        suffixes, self.item, self.start, self.length = [], [], [], []
        for i, (_, words) in enumerate(texts):
            coded, width = [self.codes[w] for w in words], min(window, len(words))
            for start in range(len(words) - width + 1):
                suffixes.append(coded[start:start + width] + [0] * (window - width))
                self.item.append(i)
                self.start.append(start)
                self.length.append(width)
        self.item, self.start, self.length = (np.array(x, np.int64) for x in (self.item, self.start, self.length))
        self.shortest = int(self.length.min(initial=window))
        rows = np.array(suffixes, ">u4").reshape(-1, window)
        self.lowest, some, self.sequence = np.unique(keys(rows), return_index=True, return_inverse=True)
        self.highest = keys(np.where(rows[some] > 0, rows[some], 0xFFFFFFFF).astype(">u4"))
        # For each distinct sequence of words, the first suffix of each item that begins with it.
        _, self.holders = np.unique(self.sequence * max(len(texts), 1) + self.item, return_index=True)
        self.ends = np.searchsorted(self.sequence[self.holders], np.arange(len(self.lowest)), "right")

    def search(self, coded: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (suffix number, position) in a shard that ends with ``window`` zeros, by item and position."""
        usable = np.lib.stride_tricks.sliding_window_view(coded != 0, self.shortest).all(axis=1)
        places = np.flatnonzero(usable[:len(coded) - window + 1])
        suffixes = keys(np.lib.stride_tricks.sliding_window_view(coded, window)[places].astype(">u4"))
        order = np.argsort(suffixes, kind="stable")
        array, suffixes = places[order], suffixes[order]
        first, last = np.searchsorted(suffixes, self.lowest, "left"), np.searchsorted(suffixes, self.highest, "right")
        found, at = ranges(first, last)
        held, holder = ranges(np.append(0, self.ends[:-1])[found], self.ends[found])
        suffix, place = self.holders[holder], array[at[held]]
        order = np.lexsort((place, self.item[suffix]))
        return suffix[order], place[order]

    def longest(self, found: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Join the pairs of ``search`` that follow each other in both texts: suffix number, position and number of words."""
        item, sequence, length = memoryview(self.item), memoryview(self.sequence), memoryview(self.length)
        begun, steps = None, 0
        for suffix, place in zip(found.tolist(), places.tolist()):
            if begun:
                at = begun[0] + steps
                if place == begun[1] + steps and at < len(item) and item[at] == item[suffix] and sequence[at] == sequence[suffix]:
                    steps += 1
                    continue
                yield *begun, length[begun[0]] + steps - 1
            begun, steps = (suffix, place), 1
        if begun:
            yield *begun, length[begun[0]] + steps - 1


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` up to its ``last``, with the number of the range that each belongs to."""
    counts = last - first
    number = np.repeat(np.arange(len(counts)), counts)
    return number, np.arange(len(number)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort like the rows."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def find_matches(docs: DataFrame, items: DataFrame, window: int, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Longest verbatim matches of at least ``window`` words between documents and test items.

    An item with fewer words counts as one window; one without words, or a NULL
    text, matches nothing. Letters A-Z are compared in lower case, punctuation
    is skipped. Where an item holds the first ``window`` words of a match more
    than once, the match is told from the first of these places and goes on as
    long as that place does. Returns one row per input row: the id column, ``n_words`` and
    ``matches``, an array of (item_id, item_word, doc_word, n_words).
    """
    items = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("name"), F.col(item_text_column).alias("text"))
    items = items.where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    kind = docs.select(id_column).schema[0].dataType.simpleString()

    def searcher(block: list[tuple[str, str]], last: bool):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tests = TestItems(block, window)
            code = tests.codes.get
            for part, texts in text_slices(batches):
                coded, starts, n = [], [], 0
                counts = []
                for text in texts:
                    words = words_of(text)
                    counts.append(len(words))
                    starts.append(n)
                    coded.append(np.array([code(w, 0) for w in words] + [0] * window, np.uint32))
                    n += len(words) + window
                matches = part.column(2).to_pylist()
                for suffix, place, length in tests.longest(*tests.search(np.concatenate(coded), window)):
                    doc = bisect(starts, place) - 1
                    match = (tests.names[tests.item[suffix]], int(tests.start[suffix]), place - starts[doc], length)
                    matches[doc].append(dict(zip(MATCH.names, match)))
                columns = [part.column(0), pa.array(counts, pa.int64()) if last else part.column(1), pa.array(matches, pa.list_(MATCH))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words" if last else "text", "matches"])

        return search

    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.array().cast(MATCHES).alias("matches"))
    for i in range(max(blocks, 1)):
        block = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(max(blocks, 1))) == i).collect()
        last = i == max(blocks, 1) - 1
        found = found.mapInArrow(searcher([tuple(r) for r in block], last),
                                 f"id {kind}, {'n_words bigint' if last else 'text string'}, matches {MATCHES}")
        if not last:
            found = materialize(found, "matches")  # so that neither the plan nor the driver holds more than one block
    return found.select(F.col("id").alias(id_column), "n_words", "matches")


def covered_words(matches: Column) -> Column:
    """Number of document words that lie in any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(spans, start, lambda s, x: F.struct(F.greatest(s.end, x.b).alias("end"),
                                                           (s.total + F.greatest(F.lit(0), x.b - F.greatest(s.end, x.a))).alias("total")),
                       lambda s: s.total)
