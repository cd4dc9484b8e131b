"""Ranked lexical search of documents by dense matrix products.

Queries come in blocks. The distinct terms of a block are its vocabulary; a
matrix holds the weight of each term (rows) in each query (columns). Documents
stream past in tiles: a tile's matrix holds what each vocabulary term adds to
each document, and its product with the weights gives every score of the tile.
All entries are whole numbers, and a product covers so few terms that its sums
stay below 2**53, where float64 still counts exactly.

A document's score for a query is the sum, over the query's distinct terms, of
weight x impact. With N documents that have a term, df of them holding this
one, tf occurrences in a document of n terms, and L terms in all documents:

* weight = floor(1000 ln((2N + 2) / (2 df + 1)))
* impact = 10**9 tf div (1000 tf + 20 m), where m = 50 + (50 n N div L)

so frequent terms count less, repeats count ever less, and long documents
need more of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import int_lists, materialize, text_slices

#: A term is a longest run of letters, digits and characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Above every impact.
MOST_IMPACT = 10**6
#: Vocabulary terms in one matrix product, and entries of one tile of documents.
TILE_TERMS = 4096
TILE_ENTRIES = 4_000_000
#: Terms times queries at which a block is closed, so that its matrix fits into a task.
BLOCK_ENTRIES = 5_000_000
RANKED = "item bigint, rank int, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def query_blocks(texts: Iterable[tuple[int, str | None]]) -> Iterator[tuple[dict[str, int], list[tuple[int, list[int]]]]]:
    """Cut numbered queries into blocks: the vocabulary (term to its number) and each query's distinct terms."""
    numbers, queries = {}, []
    for item, text in texts:
        queries.append((item, sorted({numbers.setdefault(t, len(numbers)) for t in terms_of(text)})))
        if len(queries) * len(numbers) >= BLOCK_ENTRIES:
            yield numbers, queries
            numbers, queries = {}, []
    if queries:
        yield numbers, queries


def vocabulary_counts(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Per document with a term: its id, ``n`` terms, and the vocabulary terms in it with their frequencies."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [Counter(terms_of(t)) for t in texts]
            held = [[(numbers[t], tf) for t, tf in counts.items() if t in numbers] for counts in found]
            columns = [int_lists([np.array([x[i] for x in h], np.int32).tobytes() for h in held]) for i in (0, 1)]
            totals = pa.array([c.total() for c in found], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), totals, *columns], names=["doc_id", "n", "terms", "tfs"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tfs array<int>").where("n > 0")


def best_of(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest positive scores, the lower id first among equals."""
    places = np.flatnonzero(scores > 0)
    if len(places) > top:
        bar = np.partition(scores[places], -top)[-top]
        places = places[scores[places] >= bar]
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def scored(counts: DataFrame, queries: list[tuple[int, list[int]]], weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The ``top`` best documents of each query among those of every task: item, doc_id, score."""
    size = len(weights)
    step = max(1, min(TILE_TERMS, (2**53 - 1) // (MOST_IMPACT * max(1, int(weights.max(initial=0))))))
    items = np.array([item for item, _ in queries])
    terms = [t for _, held in queries for t in held]
    owners = np.repeat(np.arange(len(queries)), [len(held) for _, held in queries])

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((size, len(queries)), np.float64)
        matrix[terms, owners] = weights[terms]
        best = [(np.array([], np.int64), np.array([], np.int64)) for _ in queries]
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(batch.num_rows), lengths)
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            m = np.array([50 + 50 * int(x) * n_docs // n_terms for x in n], np.int64)
            impact = 10**9 * tf // (1000 * tf + 20 * m[rows])
            high = max(1, TILE_ENTRIES // step)
            for top_row in range(0, batch.num_rows, high):
                inside = slice(*np.searchsorted(rows, [top_row, top_row + high]))
                here = min(high, batch.num_rows - top_row)
                total = np.zeros((here, len(queries)), np.int64)
                for first in range(0, size, step):
                    chosen = np.flatnonzero((held[inside] >= first) & (held[inside] < first + step))
                    # Only terms that the tile's documents hold get a column.
                    columns, at = np.unique(held[inside][chosen], return_inverse=True)
                    tile = np.zeros((here, len(columns)), np.float64)
                    tile[rows[inside][chosen] - top_row, at] = impact[inside][chosen]
                    total += (tile @ matrix[columns]).astype(np.int64)
                tile_ids = ids[top_row:top_row + here]
                for q, (best_scores, best_ids) in enumerate(best):
                    places = best_of(total[:, q], tile_ids, top)
                    if len(places):
                        both = np.append(best_scores, total[places, q]), np.append(best_ids, tile_ids[places])
                        places = best_of(*both, top)
                        best[q] = both[0][places], both[1][places]
        sizes = [len(s) for s, _ in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items, sizes)), pa.array(np.concatenate([i for _, i in best])),
                                          pa.array(np.concatenate([s for s, _ in best]))], names=["item", "doc_id", "score"])

    return counts.mapInArrow(rank, "item bigint, doc_id bigint, score bigint")


def search_block(docs: DataFrame, numbers: dict[str, int], queries: list[tuple[int, list[int]]], top: int) -> DataFrame:
    counts = materialize(vocabulary_counts(docs, numbers), "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    found = scored(counts.where(F.size("terms") > 0).where("doc_id is not null"), queries, weights, n_docs, n_terms or 1, top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Rank all documents for each item and return the ``top`` best: item_id, rank, doc_id, score.

    Every row of ``items`` (``item_id``, ``text``) is a query of its own, so a
    repeated id gets its ranks once for each row. Documents that share no term
    with an item, or only terms of weight zero, aren't returned for it. Equal
    scores go by ascending ``doc_id``; repeated documents are all ranked. NULL
    and empty texts hold no terms. Documents without an id count in the
    statistics and can't be found. Further columns are ignored.

    Items pass through the driver in blocks; each block's ranking is written
    before the next is read.
    """
    numbered = materialize(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    rows = ((r.item, r.text) for r in numbered.select("item", "text").toLocalIterator())
    ranked = [materialize(search_block(docs, *block, top), "ranked") for block in query_blocks(rows)]
    found = reduce(DataFrame.unionByName, ranked, docs.sparkSession.createDataFrame([], RANKED))
    return found.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
