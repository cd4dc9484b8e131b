"""Approximate statistics within their error bounds, and components against a brute-force union-find."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators import components
from paddock.plans import jobs, networks
from tests.compare import duck
from paddock.plans.racing_sql import PROCESSED_SQL


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "odd")


def test_quantiles_within_one_percent_of_rank(spark, landing):
    got = {r.circuit_id: r for r in jobs.lap_time_quantiles_approx(spark, landing).collect()}
    con = duck(landing)
    rows = con.execute(f"""WITH {PROCESSED_SQL}
        SELECT r.circuit_id, list(l.milliseconds ORDER BY l.milliseconds) FROM p_laps l
        JOIN p_races r ON r.race_id = l.raceId WHERE r.circuit_id IS NOT NULL AND l.milliseconds IS NOT NULL
        GROUP BY r.circuit_id""").fetchall()
    assert rows and set(got) == {c for c, _ in rows}
    for circuit, values in rows:
        n = len(values)
        assert got[circuit].laps == n
        for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = getattr(got[circuit], name)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (circuit, name, v, lo, hi, target)


def test_distinct_drivers_within_five_percent(spark, landing):
    got = jobs.distinct_drivers_approx(spark, landing)
    con = duck(landing)
    exact = {(c, y): (d, n) for c, y, d, n in con.execute(f"""WITH {PROCESSED_SQL}
        SELECT r.circuit_id, r.race_year, count(DISTINCT l.driverId), count(*) FROM p_laps l
        JOIN p_races r ON r.race_id = l.raceId GROUP BY r.circuit_id, r.race_year""").fetchall()}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        d, n = exact[(r.circuit_id, r.race_year)]
        assert r.laps == n
        assert abs(r.drivers - d) <= 0.05 * d


def test_components_match_union_find(spark, landing):
    results = jobs.ingest_results(spark, landing).filter(
        F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()).select(
        "race_id", "constructor_id", "driver_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_entry = {}
    for r in results:
        parent.setdefault(r.driver_id, r.driver_id)
        by_entry.setdefault((r.race_id, r.constructor_id), []).append(r.driver_id)
    for drivers in by_entry.values():
        for d in drivers[1:]:
            a, b = find(drivers[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    want = {d: (min(m), len(m)) for m in members.values() for d in m}
    got = {r.driver_id: (r.component_id, r.size) for r in jobs.teammate_components(spark, landing).collect()}
    assert got == want


def test_a_long_chain_of_team_mates_takes_few_rounds(spark, monkeypatch):
    rounds, keep = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: rounds.append(label) or keep(df, label))
    results = spark.createDataFrame([(i, i + k, 1) for i in range(1, 60) for k in (0, 1)] + [(99, 99, 1), (1, 1, None)], "race_id INT, driver_id INT, constructor_id INT")
    got = {r.driver_id: (r.component_id, r.size) for r in networks.teammate_components(results).collect()}
    assert got == {99: (99, 1)} | {i: (1, 60) for i in range(1, 61)}
    assert len(rounds) < 12
