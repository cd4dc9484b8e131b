"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the same bit in the
hashes of all word shingles of a text. Documents whose fingerprints differ in a
few bits are linked, and linked documents form groups.

Distances to a fixed set of reference fingerprints (pivots) are computed once
per fingerprint. By the triangle inequality two fingerprints within ``d`` bits
differ by at most ``d`` in every such distance, so pairs that differ by more in
any are discarded and only the survivors are compared bit by bit.

Pairs come from buckets. The bits are cut into blocks, and fingerprints within
``d`` bits agree in all but ``d`` blocks, so each fingerprint is filed once per
choice of agreeing blocks. The number of blocks follows the number of
fingerprints, which keeps buckets small at any size. Copies share a fingerprint
and are filed once; very large buckets are cut into cells that still bring each
pair together; and within a cell a group of near copies gives a spanning tree of
links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from paddock.llm.common import materialize, text_slices
from paddock.llm.components import connected_components

BITS = 64
#: Reference fingerprints: multiples of the golden ratio's fraction, whose bits are well spread.
PIVOTS = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Fingerprints of one bucket that one task compares with each other.
CELL = 20_000
#: Buckets up to this size are compared in step, many at a time.
SMALL = 16


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """SimHash over XXH64 of the word shingles (repeats count; ASCII letters lower-cased); 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = np.array([xxh64_intdigest(joined[a:b], seed)
                       for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text",
                 carried: Sequence[str] = ()) -> DataFrame:
    """The id and carried columns and ``fingerprint`` (bigint, the same 64 bits) of every row."""
    names = [id_column, *carried]

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            kept = [part.column(0), *part.columns[2:]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(values)], names=[*names, "fingerprint"])

    rows = docs.select(id_column, text_column, *carried)
    return rows.mapInArrow(compute, StructType([rows.schema[n] for n in names]).add("fingerprint", LongType()))


def pivot_distances(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)


def close(values: np.ndarray, table: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs of rows lie within ``distance`` bits: pivots discard, the bits decide."""
    kept = np.flatnonzero(np.abs(table[left] - table[right]).max(axis=1, initial=0) <= distance)
    return kept[np.bitwise_count(values[left[kept]] ^ values[right[kept]]) <= distance]


def link_cell(values: np.ndarray, table: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what a large cell holds: a search that takes each fingerprint out as it is reached."""
    waiting, reached = np.arange(len(values)), []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[-1]], waiting[:-1]
        at = reached.pop()
        near = close(values, table, np.full(len(waiting), at), waiting, distance)
        if len(near):
            yield np.full(len(near), values[at]), values[waiting[near]]
            reached.extend(waiting[near].tolist())
            waiting = np.delete(waiting, near)


def link_sorted(cells: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within runs of equal cells."""
    table = pivot_distances(values)
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sizes = np.diff(np.append(starts, len(cells)))
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        yield from link_cell(values[start:start + size], table[start:start + size], distance)
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, SMALL):
        left = np.flatnonzero((cells[:-step] == cells[step:]) & small[:-step]) if len(cells) > step else np.array([], np.int64)
        if not len(left):
            return
        near = left[close(values, table, left, left + step, distance)]
        yield values[near], values[near + step]


def fingerprint_links(values: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those within ``distance`` bits.

    ``values`` has one column of distinct fingerprints. Two of them are in one
    connected component of the result exactly if steps of at most ``distance``
    bits lead from one to the other.
    """
    column = values.columns[0]
    count = values.count()
    blocks = distance + 2
    while blocks < BITS and (blocks - distance) * BITS // blocks < min(count.bit_length(), 36):
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    choices = F.array(*[F.xxhash64(F.lit(i), F.col(column).bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    filed = values.select(F.explode(choices).alias("bucket"), F.col(column).alias("value"))
    # Buckets of one go at once; the others are cut into parts, and a cell is a pair of parts.
    sizes = filed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL).cast("int")
    own = F.pmod(F.xxhash64("value"), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    filed = filed.join(sizes, "bucket").select(F.explode(cells).alias("cell"), "value")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.array([], np.int64), np.array([], np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                cells = np.concatenate([cells, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            # The last cell may go on in the next batch.
            whole = len(cells) if batch is None else int(np.searchsorted(cells, cells[-1]))
            if whole:
                for a, b in link_sorted(cells[:whole], values[:whole], distance):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
                cells, values = cells[whole:], values[whole:]

    return filed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, id_column: str = "doc_id",
                    text_column: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id and carried columns, ``fingerprint`` (bigint),
    ``component`` (the smallest fingerprint of its group, as a signed number)
    and ``component_id`` (the smallest id of the group, itself included; NULL
    ids count for nothing). NULL texts, and texts without words, have
    fingerprint zero and are grouped like any other.
    """
    marked = materialize(fingerprints(docs, shingle, id_column, text_column, carried), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least_id"))
    links = fingerprint_links(classes.select("fingerprint"), distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("root", "fingerprint"))
    groups = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    members = classes.select("fingerprint", "component").join(groups, "component")
    return marked.join(members, "fingerprint").select(id_column, *carried, "fingerprint", "component", "component_id")
