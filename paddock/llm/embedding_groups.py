"""Near-duplicate vectors by neighbour descent.

Every vector keeps a list of its nearest neighbours within its label. The
lists start from a few random orderings in which similar vectors tend to stand
close together, and get better in rounds: vectors that name the same neighbour
meet there and are compared, since a neighbour's neighbour is likely to be a
neighbour too. When few lists still change, the links that reach the wanted
similarity are kept.

A list in which every entry reaches it is saturated: more may have been left
out. It is then enlarged to everything that its links lead to, directly or
through others, and compared with all of that in blocks.

At the end, a sample of vectors is compared with all others of their labels.
While the links found fall short of the wanted recall, the lists are doubled
and the rounds go on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import materialize
from paddock.llm.components import connected_components

#: Entries of a neighbour list at first, and random orderings that the lists start from.
NEIGHBOURS = 12
ORDERINGS = 4
#: About how many vectors meet at one place.
MEETING = 64
#: Rounds end when a smaller share of all list entries is new.
SETTLED = 0.02
#: About how many vectors a block of a saturated list has on each side, and how many are audited.
BLOCK = 2000
AUDITED = 1000

PAIRS = "node bigint, near bigint, similarity double"


def matrix_of(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column whose values have one length."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # Scaled by powers of two first, which keeps squares in range and rounds nothing.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def runs(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of rows with equal keys."""
    size = len(keys[0])
    changes = np.zeros(size + 1, bool)
    changes[[0, size]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    edges = np.flatnonzero(changes).tolist()
    return list(zip(edges, edges[1:]))


def nearest(ids: np.ndarray, rows: np.ndarray, keep: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's ``keep`` most similar others that beat what it already has: node, near, similarity."""
    table = rows @ rows.T
    np.fill_diagonal(table, -2)
    keep = min(keep, len(ids) - 1)
    best = np.argpartition(-table, keep - 1, axis=1)[:, :keep]
    found = np.take_along_axis(table, best, axis=1)
    node, place = np.nonzero(found > least[:, None])
    return ids[node], ids[best[node, place]], found[node, place]


def pair_batch(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in (np.int64, np.int64, np.float64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "near", "similarity"])


def first_pairs(nodes: DataFrame, keep: int) -> DataFrame:
    """Compare vectors that stand close together when each label is ordered by the sides of random planes."""
    kind = nodes.schema["vector"].dataType.simpleString()

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for start, end in runs(sizes):
                part, width = batch.slice(start, end - start), int(sizes[start])
                if width not in planes:
                    planes[width] = np.random.default_rng(width).standard_normal((width, ORDERINGS * 64))
                sides = np.packbits(matrix_of(part.column(2)) @ planes[width] > 0, axis=1).view(">u8").astype(np.uint64) >> 1
                for i in range(ORDERINGS):
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(end - start, i, np.int32)), pa.array(sides[:, i].astype(np.int64))],
                                                     names=["node", "space", "vector", "ordering", "side"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], batch.column(0).to_numpy()
            spaces = batch.column(1).dictionary_encode().indices.to_numpy()
            for start, end in runs(spaces, batch.column(3).to_numpy()):
                groups = max(1, round((end - start) / MEETING))
                edges = np.linspace(start, end, groups + 1).astype(int).tolist()
                for low, high in zip(edges, edges[1:]):
                    if high - low > 1:
                        found.append(nearest(ids[low:high], matrix_of(batch.column(2).slice(low, high - low)), keep, np.full(high - low, -2.0)))
            yield pair_batch(found)

    placed = nodes.select("node", "space", "vector").mapInArrow(arrange, f"node bigint, space string, vector {kind}, ordering int, side bigint")
    order = ["space", "ordering", "side"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(meet, PAIRS)


def best_lists(pairs: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest neighbours of every node, and how many of them are new.

    A node gets few pairs from each of the few places where it meets others, so its group stays small.
    """
    once = pairs.repartition("node").groupBy("node", "near").agg(F.max("similarity").alias("similarity"), F.min("new").alias("new"))
    entry = F.struct("similarity", "near", "new")
    lists = once.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(entry), asc=False), 1, keep).alias("list"))
    return lists.withColumn("n_new", F.aggregate("list", F.lit(0), lambda n, e: n + e.new))


def whole_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Sorted batches cut so that rows with equal first two columns stay together, with the runs of such rows."""
    held = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held is not None else batch
        found = runs(*(held.column(i).to_numpy() for i in (0, 1))) if held.num_rows else []
        if len(found) > 1:
            last = found.pop()[0]
            yield held.slice(0, last), found
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield held, [(0, held.num_rows)]


def next_pairs(nodes: DataFrame, lists: DataFrame, keep: int, turn: int) -> DataFrame:
    """Let the nodes that name the same neighbour meet there, and the neighbour with them.

    A neighbour that many name has several places, to which they are dealt anew in each round.
    """
    named = lists.select("node", F.explode("list").alias("e")).select("node", F.col("e.near").alias("place"), F.col("e.new").alias("new"))
    # Where no entry is new, all have met before, unless they were dealt to several places.
    places = named.groupBy("place").agg(F.count("*").alias("visitors"), F.max("new").alias("new"))
    places = places.where((F.col("new") > 0) | (F.col("visitors") > MEETING)).select("place", F.ceil(F.col("visitors") / MEETING).alias("parts"))
    visits = named.select("node", "place").unionByName(nodes.select("node", F.col("node").alias("place"))).join(places, "place")
    # A list that isn't full yet takes every neighbour.
    least = F.when(F.size("list") < keep, F.lit(-2.0)).otherwise(F.element_at("list", -1)["similarity"])
    held = nodes.select("node", "vector").join(lists.select("node", least.alias("least")), "node")
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.col("parts"))
    members = visits.join(held, "node").select("place", part.alias("part"), "node", "least", "vector")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in whole_runs(batches):
            ids, least = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            yield pair_batch([nearest(ids[i:j], matrix_of(batch.column(4).slice(i, j - i)), keep, least[i:j]) for i, j in groups if j - i > 1])

    return members.repartition("place", "part").sortWithinPartitions("place", "part").mapInArrow(meet, PAIRS)


def descend(nodes: DataFrame, lists: DataFrame | None, keep: int) -> DataFrame:
    """Refine the neighbour lists until few of their entries are new."""
    if lists is None:
        lists = materialize(best_lists(first_pairs(nodes, keep).withColumn("new", F.lit(1)), keep), "neighbours")
    turn = 0
    while True:
        entries, new = lists.agg(F.sum(F.size("list")), F.sum("n_new")).first()
        if not new or (turn and new < SETTLED * entries):
            return lists
        turn += 1
        known = lists.select("node", F.explode("list").alias("e")).select("node", "e.near", "e.similarity", F.lit(0).alias("new"))
        found = next_pairs(nodes, lists, keep, turn).withColumn("new", F.lit(1))
        lists = materialize(best_lists(known.unionByName(found), keep), "neighbours")


def counted_in_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Linked copies of every node among all members of its ``root``, in blocks of pairs of parts: node, linked."""
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    filed = members.join(parts, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    filed = filed.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector")

    def count(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        own = block["own"].to_numpy() == block["low"][0].as_py()
        rows, ids, copies = matrix_of(block["vector"].chunk(0)), block["node"].to_numpy(), block["copies"].to_numpy()
        if own.all():
            near = rows @ rows.T >= threshold
            np.fill_diagonal(near, False)
            return pa.table({"node": ids, "linked": near @ copies})
        near = rows[own] @ rows[~own].T >= threshold
        return pa.table({"node": np.append(ids[own], ids[~own]), "linked": np.append(near @ copies[~own], near.T @ copies[own])})

    return filed.groupBy("root", "low", "high").applyInArrow(count, "node bigint, linked bigint").groupBy("node").agg(F.sum("linked").alias("linked"))


def link(nodes: DataFrame, lists: DataFrame, keep: int, threshold: float) -> DataFrame:
    """Every linked node with the ``root`` of its component and the number of ``linked`` copies of others."""
    close = lists.select("node", F.explode("list").alias("e")).where(F.col("e.similarity") >= threshold).select(
        F.least("node", "e.near").alias("a"), F.greatest("node", "e.near").alias("b")).distinct()
    close = materialize(close, "vector-links")
    roots = connected_components(close).withColumnRenamed("node", "linked_node")
    members = materialize(nodes.join(roots, F.col("node") == F.col("linked_node")).select("root", "node", "copies", "vector"), "linked-vectors")
    full = lists.where(F.size("list") >= keep).where(F.element_at("list", -1)["similarity"] >= threshold).select("node")
    enlarged = members.join(full, "node", "left_semi").select("root").distinct()
    blocks = counted_in_blocks(members.join(enlarged, "root", "left_semi"), threshold)
    both = close.unionByName(close.select(F.col("b").alias("a"), F.col("a").alias("b")))
    listed = both.join(members.join(enlarged, "root", "left_anti").select(F.col("node").alias("b"), "copies"), "b").groupBy(
        F.col("a").alias("node")).agg(F.sum("copies").alias("linked"))
    return materialize(members.select("root", "node").join(blocks.unionByName(listed), "node"), "linked-counts")


def recall(nodes: DataFrame, linked: DataFrame, threshold: float) -> float:
    """Share of a sample's links that were found; the sample is compared with every vector of its labels."""
    step = -(-nodes.count() // AUDITED)
    sample = nodes.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(step)) == 0).select("node", "space", "vector").toArrow().combine_chunks()
    audited = {space: sample.filter(pc.equal(sample["space"], space)).combine_chunks() for space in sample["space"].unique().to_pylist()}
    audited = {space: (t["node"].to_numpy(), matrix_of(t["vector"].chunk(0))) for space, t in audited.items()}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, int] = {}
        for batch in batches:
            for space in batch.column(0).unique().to_pylist():
                if space in audited:
                    part = batch.filter(pc.equal(batch.column(0), space))
                    ids, rows = audited[space]
                    near = rows @ matrix_of(part.column(2)).T >= threshold
                    near &= ids[:, None] != part.column(1).to_numpy()
                    for node, n in zip(ids.tolist(), (near @ part.column(3).to_numpy()).tolist()):
                        total[node] = total.get(node, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()) for total in (list(total), list(total.values()))], names=["node", "held"])

    held = nodes.select("space", "node", "vector", "copies").mapInArrow(count, "node bigint, held bigint").groupBy("node").agg(F.sum("held").alias("held"))
    total, found = held.join(linked, "node", "left").agg(F.sum("held"), F.sum(F.least("held", F.coalesce("linked", F.lit(0))))).first()
    return found / total if total else 1.0


def near_duplicates(vectors: DataFrame, threshold: float, wanted_recall: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the least id reachable by links, its own
    included) and ``kept`` (whether that is its own id).

    Rows with equal vectors and labels are linked copies of each other.
    Nothing links with a row whose id or label is NULL, or whose vector is
    NULL, empty or zero or holds NULL or non-finite entries; nor do vectors of
    different lengths link. Further columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("vector", lambda c: c != 0)
    usable = F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull() & F.col("label").isNotNull()
    rows = rows.withColumn("space", F.when(usable, F.concat_ws(" ", F.size("vector"), "label")))
    nodes = rows.where("space is not null").groupBy("space", "vector").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    keep, lists, count = NEIGHBOURS, None, nodes.count()
    while True:
        lists = descend(nodes, lists, keep)
        linked = link(nodes, lists, keep, threshold)
        if keep >= count or recall(nodes, linked, threshold) >= wanted_recall:
            break
        # Every entry counts as new, since the longer lists can take more of what has met before.
        keep *= 2
        lists = lists.withColumn("list", F.transform("list", lambda e: e.withField("new", F.lit(1)))).withColumn("n_new", F.size("list"))
    groups = nodes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(least, "root").select("space", "vector", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.join(groups, ["space", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
