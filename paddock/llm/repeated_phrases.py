"""Removing word passages that recur anywhere in a corpus.

A word is removed if it lies in a window of ``window`` words whose sequence
also starts at another place, in the same text or another one.

Finding the places is done with phrase automata, sharded so that each text
meets only the phrases it can hold:

1. Every window is filed under its anchor, the short word group with the
   smallest hash inside it. Equal windows have equal anchors, neighbouring
   windows mostly share one, so only about one row in fourteen words is counted.
2. Anchors seen twice mark the stretches of text that may recur. A stretch and
   its neighbours' words form a context; equal contexts are counted, not kept.
3. A shard holds all contexts of its anchors. It confirms which windows recur,
   compiles the confirmed passages into an Aho-Corasick automaton over words
   and runs its contexts through it to locate every occurrence.
   An anchor with more places than a shard takes isn't sharded: the windows of
   its contexts are counted by their own hashes, so no task holds all of them.
4. The located spans go back to their texts, and their words are cut out.

Copies of a text are worked on once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import BATCH_CHARS, materialize, text_slices

ANCHOR_WORDS = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Words of the contexts that share an automaton (those of one anchor stay together). Twice as many distinct ones still have a character each.
SHARD_WORDS = 350_000


def shard_contexts(window: int) -> int:
    """Contexts that fill a shard. All windows of a context hold its anchor, so it has less than two windows' words."""
    return max(1, SHARD_WORDS // (2 * window))


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window start of each run of windows that share an anchor."""
    from xxhash import xxh64_intdigest

    width = min(ANCHOR_WORDS, window)
    hashes = np.array([xxh64_intdigest(w) for w in words], np.uint64)
    groups = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        groups = groups * MULTIPLIER + hashes[i:i + len(groups)]
    groups = (groups ^ (groups >> np.uint64(32))) * MULTIPLIER
    views = np.lib.stride_tricks.sliding_window_view(groups, window - width + 1)
    at = views.argmin(axis=1) + np.arange(len(views))
    firsts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return groups[at[firsts]].view(np.int64), firsts, np.append(firsts[1:], len(at)) - 1


def recurring_spans(contexts: list[tuple[str, int]], window: int) -> list[list[tuple[int, int]]]:
    """Word spans of each (context, number of occurrences) that lie in recurring windows.

    Words are written as single characters, so a passage is a string to the automaton.
    """
    from ahocorasick import STORE_LENGTH, Automaton

    codes: dict[str, str] = {}
    texts, counts = [], Counter()
    for context, copies in contexts:
        words = context.split(" ")
        for word in words:
            if word not in codes:
                codes[word] = chr(len(codes) + (1 if len(codes) < 0xD7FF else 0x801))  # surrogates are no characters
        text = "".join([codes[w] for w in words])
        texts.append(text)
        for i in range(len(text) - window + 1):
            counts[text[i:i + window]] += copies
    automaton, passages = Automaton(STORE_LENGTH), set()
    for text in texts:
        start = None
        for i in range(len(text) - window + 2):
            recurs = i <= len(text) - window and counts[text[i:i + window]] > 1
            if recurs and start is None:
                start = i
            elif not recurs and start is not None:
                passages.add(text[start:i + window - 1])
                start = None
    if not passages:
        return [[] for _ in texts]
    for passage in passages:
        automaton.add_word(passage)
    automaton.make_automaton()
    return [[(end - length + 1, end + 1) for end, length in automaton.iter(text)] for text in texts]


def locate(contexts: DataFrame, window: int) -> DataFrame:
    """The recurring spans of distinct contexts; columns anchor, context, copies and context_id are expected."""
    full = shard_contexts(window)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(shard: list[tuple]) -> pa.RecordBatch:
            spans = recurring_spans([(context, copies) for _, context, copies, _ in shard], window)
            kept = [(row[3], [a for a, _ in s], [b for _, b in s]) for row, s in zip(shard, spans) if s]
            kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in kept], k) for i, k in enumerate(kinds)],
                                              names=["context_id", "starts", "ends"])

        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        shard: list[tuple] = []
        for _, group in groupby(rows, itemgetter(0)):
            shard.extend(group)
            if len(shard) >= full:
                yield found(shard)
                shard = []
        if shard:
            yield found(shard)

    return contexts.select("anchor", "context", "copies", "context_id").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(search, "context_id string, starts array<int>, ends array<int>")


def locate_by_windows(contexts: DataFrame, window: int) -> DataFrame:
    """The same spans as from ``locate``, for anchors with any number of contexts: windows are counted across all tasks."""

    def cut_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for part, texts in text_slices(batches, limit=BATCH_CHARS // window):
            rows, starts, hashes = [], [], []
            for i, text in enumerate(texts):
                words = text.encode().split(b" ")
                for start in range(len(words) - window + 1):
                    rows.append(i)
                    starts.append(start)
                    hashes.append(xxh3_128_digest(b" ".join(words[start:start + window])))
            rows = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(2).take(rows), pa.array(starts, pa.int32()),
                                              pa.array(hashes, pa.binary())], names=["context_id", "copies", "start", "window"])

    windows = contexts.select("context_id", "context", "copies").mapInArrow(cut_windows, "context_id string, copies bigint, start int, window binary")
    recurring = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    found = windows.join(recurring, "window").groupBy("context_id").agg(F.collect_list("start").alias("starts"))
    return found.select("context_id", "starts", F.transform("starts", lambda s: s + window).alias("ends"))


def remove_repeats(docs: DataFrame, window: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut recurring passages out of whole texts.

    Words are runs of characters other than ASCII white space, compared
    unchanged. All windows are judged on the input: a passage is removed at
    each of its places. Returns one row per input row: the id column,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space. NULL and blank texts have no words and an empty ``kept``; texts
    shorter than a window stay whole.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("id", "text", F.md5("text").alias("text_key"))
    kind = rows.schema["id"].dataType.simpleString()

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            kept, filed = [], []
            for i, text in enumerate(texts):
                words = text.encode().split()
                if len(words) >= window:
                    kept.append(i)
                    filed.append(anchors(words, window))
            columns = [pa.array([f[i] for f in filed], pa.list_(t)) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(kept, pa.int32())),
                                              part.column(2).take(pa.array(kept, pa.int32())), *columns],
                                             names=["id", "text_key", "anchors", "firsts", "lasts"])

    filed = rows.mapInArrow(file, f"id {kind}, text_key string, anchors array<bigint>, firsts array<int>, lasts array<int>")
    filed = filed.groupBy("text_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("anchors").alias("anchors"),
                                          F.any_value("firsts").alias("firsts"), F.any_value("lasts").alias("lasts"))
    filed = materialize(filed, "anchors")
    recurring = filed.select("copies", F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.sum("copies").alias("n"), F.count("*").alias("places")).where("n > 1") \
        .select("anchor", (F.col("places") > shard_contexts(window)).alias("crowded"))
    places = filed.select("text_key", "id", "copies", F.explode(F.arrays_zip("anchors", "firsts", "lasts")).alias("at"))
    places = places.select("text_key", "id", "copies", F.col("at.anchors").alias("anchor"), F.col("at.firsts").alias("first"),
                           F.col("at.lasts").alias("last"))
    stretches = places.join(recurring, "anchor").groupBy("text_key", "id", "copies") \
        .agg(F.collect_list(F.struct("anchor", "first", "last", "crowded")).alias("stretches"))

    def cut_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
        for part, texts in text_slices(batches, column=0):
            out = []
            for text, key, copies, found in zip(texts, *(part.column(i).to_pylist() for i in (1, 2, 3))):
                words = text.encode().split()
                out.extend((key, copies, s["anchor"], s["first"], s["crowded"], b" ".join(words[s["first"]:s["last"] + window]).decode())
                           for s in found)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                                             names=["text_key", "copies", "anchor", "first", "crowded", "context"])

    # One of the copies stands for all: the one with the smallest id.
    contexts = rows.withColumnRenamed("id", "own").join(stretches, "text_key").where("own <=> id") \
        .select("text", "text_key", "copies", "stretches") \
        .mapInArrow(cut_contexts, "text_key string, copies bigint, anchor bigint, first int, crowded boolean, context string")
    contexts = materialize(contexts.withColumn("context_id", F.md5("context")), "contexts")
    distinct = lambda rows: rows.groupBy("anchor", "context", "context_id").agg(F.sum("copies").alias("copies"))
    located = locate(distinct(contexts.where("NOT crowded")), window).unionByName(locate_by_windows(distinct(contexts.where("crowded")), window))
    spans = contexts.select("text_key", "first", "context_id").join(located, "context_id")
    moved = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct((s.starts + F.col("first")).alias("start"), (s.ends + F.col("first")).alias("end")))
    spans = spans.select("text_key", moved.alias("spans")).groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            counts, removed, left = [], [], []
            for text, found in zip(texts, part.column(2).to_pylist()):
                words = text.encode().split()
                counts.append(len(words))
                if found:
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, [s["start"] for s in found], 1)
                    np.add.at(gone, [s["end"] for s in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(left, pa.string())], names=[id_column, "n_words", "n_removed", "kept"])

    return rows.join(spans, "text_key", "left").select("id", "text", "spans") \
        .mapInArrow(remove, f"`{id_column}` {kind}, n_words bigint, n_removed bigint, kept string")
