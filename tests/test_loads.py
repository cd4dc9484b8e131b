"""Fact tables that loads change race by race."""

import pytest
from pyspark.sql import functions as F

from paddock.session import run_folder
from paddock.sinks import loads
from tests.compare import rows_of

SCHEMA = "race_id BIGINT, lap BIGINT, v STRING, part INT"


def test_a_load_writes_only_the_races_that_it_touches(spark, monkeypatch):
    path = run_folder(spark, "loads")
    rows = lambda *values: spark.createDataFrame([(r, lap, v, 0) for r, lap, v in values], SCHEMA)
    load = lambda *values: loads.upsert_groups(spark, rows(*values), path, ["race_id", "lap"], "race_id", ["part"])
    read = lambda: {(r.race_id, r.lap, r.v) for r in loads.read_loads(spark, path, rows((1, 1, "")).schema, "race_id").collect()}
    assert load(*[(race, 1, "a") for race in range(100)], (1, 2, "a"), (None, 1, "a")) is None
    first = read()
    assert len(first) == 102
    assert load((1, 1, "b"), (200, 1, "b"), (None, 1, "b")) == [(0,)]
    want = first - {(1, 1, "a")} | {(1, 1, "b"), (200, 1, "b"), (None, 1, "b")}
    assert read() == want
    assert spark.read.parquet(path).groupBy(loads.LOAD).count().agg(F.min("count")).first()[0] == 4

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "write_marker", stop)
        load((1, 1, "c"), (2, 2, "c"))
    assert read() == want
    load((1, 1, "d"))
    assert read() == want - {(1, 1, "b")} | {(1, 1, "d")}
    named = spark.sql(loads.loads_query(spark, path, "race_id"))
    assert rows_of(named.select("race_id", "lap", "v")) == dict.fromkeys(read(), 1)


def test_a_small_load_notes_its_races_in_few_files(spark):
    path = run_folder(spark, "loads")
    rows = lambda races, v: spark.createDataFrame([(r, 1, v, r) for r in races], SCHEMA)
    load = lambda races, v: loads.upsert_groups(spark, rows(races, v), path, ["race_id", "lap"], "race_id", ["part"])
    load(range(40), "a")
    known = loads.finished_loads(spark, path)
    load(range(10, 40), "b")
    assert {r.race_id for r in loads.groups_since(spark, path, "race_id", known).collect()} == set(range(10, 40))
    assert loads.groups_since(spark, path, "race_id", loads.finished_loads(spark, path)).isEmpty()
    assert len(spark.read.parquet(f"{path}/_loads/replaced").inputFiles()) < 10


def test_finding_the_stored_rows_of_a_batch_does_not_shuffle_the_table(spark, monkeypatch):
    path, plans = run_folder(spark, "loads"), []
    rows = lambda races, laps: spark.range(races * laps).select(
        (F.col("id") % races).alias("race_id"), F.col("id").alias("lap"), F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit(0).alias("part"))
    load = lambda batch: loads.upsert_groups(spark, batch, path, ["race_id", "lap"], "race_id", ["part"])
    load(rows(100, 100))
    write = loads.write_path

    def planned(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **kwargs)

    monkeypatch.setattr(loads, "write_path", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the batch, more than its races
    try:
        load(rows(10, 1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plans[0].splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
