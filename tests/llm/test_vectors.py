"""Near-duplicate vectors, whitening and lexical search against brute force, on small invented tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import embedding_groups, jobs, lexical_search, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int"


def linked(rows, threshold):
    """Brute force: links and least reachable id of every (id, vector, label)."""
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, root = Counter(), {i: i for i, *_ in rows}
    near = [(i, j) for n, (i, v, a) in enumerate(usable) for j, w, b in usable[:n]
            if a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold]
    for i, j in near:
        links[i] += 1
        links[j] += 1
        least, other = sorted((root[i], root[j]))
        root = {k: least if r == other else r for k, r in root.items()}
    return {i: (links[i], root[i], root[i] == i) for i in root if i is not None}


@pytest.fixture
def small_lists(monkeypatch):
    monkeypatch.setattr(embedding_groups, "NEIGHBOURS", 4)
    monkeypatch.setattr(embedding_groups, "MEETING", 12)
    monkeypatch.setattr(embedding_groups, "BLOCK", 20)


def test_vector_groups_match_brute_force(spark, small_lists):
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(8).tolist(), i % 3) for i in range(400)]
    centre = random.standard_normal(8)
    # More near copies than a list has room for, and a chain whose ends aren't alike.
    rows += [(1000 + i, (centre + 0.1 * random.standard_normal(8)).tolist(), 1) for i in range(70)]
    rows += [(2000 + i, [math.cos(i / 8), math.sin(i / 8), 0, 0, 0, 0, 0, 0], 2) for i in range(30)]
    rows += [(3000 + i, rows[0][1], 0) for i in range(40)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    got = embedding_groups.near_duplicates(spark.createDataFrame(rows, VECTORS), 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == linked(rows, 0.93)
    assert len(got) == len(rows)


def test_vectors_that_link_with_nothing(spark, small_lists):
    one = [1.0, 2.0]
    rows = [(1, one, 0), (2, one, None), (3, None, 0), (4, [], 0), (5, [0.0, 0.0], 0), (6, [1.0, None], 0), (7, [float("nan"), 1.0], 0),
            (8, [1.0, 2.0, 0.0], 0), (9, [3e38, 3e38], 0), (10, [1e-40, 1e-40], 0), (11, [2.0, 4.0], 0), (None, one, 0), (12, one, 1)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("node", F.lit("x")).withColumn("n_links", F.lit(-1))
    got = embedding_groups.near_duplicates(table, 0.93)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    assert got.pop(None) == (0, None, True)
    assert got == linked(rows[:-2] + rows[-1:], 0.93)
    assert embedding_groups.near_duplicates(table.limit(0), 0.93).count() == 0


def test_whitened_vectors_match_an_eigendecomposition(spark):
    random = np.random.default_rng(3)
    rows = [(i, (random.standard_normal(6) * [5, 4, 3, 2, 1, 0.5]).tolist(), 0) for i in range(300)]
    rows += [rows[0], (900, rows[1][1], None), (901, None, 0), (902, [1.0, None], 0), (903, [float("inf")] * 6, 0), (904, [1.0] * 5, 0), (905, [], 0)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).withColumn("grid", F.lit(1)), 4).collect()
    grid = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v, _ in rows[:302]}
    fit = np.unique(list(grid.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert Counter((r.vec_id, r.component) for r in got) == Counter((i, c) for i, *_ in rows[:302] for c in (1, 2, 3, 4))
    signs = defaultdict(set)
    for r in got:
        far = grid[r.vec_id] - total / n
        white = far @ vectors[:, r.component - 1] / math.sqrt(values[r.component - 1])
        signs[r.component].add(np.sign(white * r.whitened))
        assert abs(abs(white) - abs(r.whitened)) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        assert (r.n, int(r.deviation)) == (n, int(((n * grid[r.vec_id] - total) ** 2).sum()))
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_of_equal_variances_huge_entries_and_too_few_vectors(spark):
    whiten = lambda rows: whitening.whiten(spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], VECTORS), 16).collect()
    # The corners of a cube vary alike in every direction, so any orthogonal components do.
    cube = whiten([[float(a), float(b), float(c)] for a in (0, 1) for b in (0, 1) for c in (0, 1)])
    assert Counter(r.component for r in cube) == {1: 8, 2: 8, 3: 8}
    assert all(abs(r.explained - 1 / 3) < 1e-12 and r.identity_error < 1e-12 for r in cube)
    # Four vectors in a plane leave two components.
    assert {r.component for r in whiten([[0.0, 0.0, 5.0], [1.0, 0.0, 5.0], [0.0, 3.0, 5.0], [7.0, 1.0, 5.0]])} == {1, 2}
    assert all(r.identity_error < 1e-9 for r in whiten([[1e30, 1.0], [2.0, 5e9], [7.0, 8.0]]))
    assert whiten([[1.0, 2.0]]) == whiten([[1.0, 2.0]] * 3) == whiten([]) == []


def test_characteristic_polynomial_and_roots(spark):
    matrix = [[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 10**20]]
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    # (x - 1)(x - 3)(x - 3)(x - 10**20)
    assert polynomial == [9 * 10**20, -15 * 10**20 - 9, 7 * 10**20 + 15, -10**20 - 7, 1]
    roots = whitening.largest_roots(polynomial, 4, 10**20 + 8)
    assert [(round(r), count) for r, count in roots] == [(10**20, 1), (3, 2), (1, 1)]


def ranking(docs, items, top):
    """Brute force: each item's best documents."""
    counts = [(i, Counter(lexical_search.terms_of(text))) for i, text in docs if lexical_search.terms_of(text)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(lexical_search.terms_of(text)) if t in c)
            scores += [(-score, i)] * (score > 0 and i is not None)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("tile", [4096, 3])
def test_search_ranks_as_brute_force_does(spark, monkeypatch, tile):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", tile)
    monkeypatch.setattr(lexical_search, "TILE_ENTRIES", 10 * tile)
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 200)
    random = np.random.default_rng(9)
    words = [f"w{i}" for i in range(60)] + ["ÉTÉ", "été", "Mixed", "mixed", "日本"]
    text = lambda n: " ".join(random.choice(words, n, p=None).tolist())
    docs = [(i, text(int(random.integers(1, 80)))) for i in range(300)]
    # Ties, repeats, nothing to find, a long text and a row without an id.
    docs += [(i, "tie tie w1") for i in range(500, 540)] + [docs[0], (600, None), (601, ""), (602, "?! --"), (603, "w2-w3_w4 " * 20_000), (None, "w1 w2")]
    items = [(f"i{i}", text(12)) for i in range(30)] + [("ties", "TIE"), ("twice", "w5"), ("twice", "w6 w6"), ("none", None), ("unknown", "zebra"), (None, "w7")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit(0)),
                                  spark.createDataFrame(items, "item_id string, text string").withColumn("rank", F.lit(0)), 10)
    assert Counter(map(tuple, found.collect())) == ranking(docs, items, 10)


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search(docs.limit(0), items, 5).count() == lexical_search.search(docs, items.limit(0), 5).count() == 0


def test_jobs_return_their_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whitened = jobs.whitened_vectors(spark, folder)
    assert whitened.schema["deviation"].dataType.simpleString() == "bigint"
    assert whitened.where("identity_error <= 0.0001").count() == 16 * spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert jobs.near_duplicate_vectors(spark, folder).columns == ["vec_id", "n_links", "component_id", "kept"]
    assert jobs.ranked_documents(spark, folder).groupBy("item_id").count().agg(F.max("count")).first()[0] == 50
