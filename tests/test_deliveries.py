"""Deliveries that lack feeds, come again unchanged, or come again corrected."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.plans import ingestion, jobs
from paddock.plans.ingestion import LandingSource, Warehouse, ingest_deliveries, read_processed
from paddock.session import run_folder
from paddock.sources.feeds import CIRCUITS, FEEDS, LAP_TIMES, RESULTS

DAY = "2021-03-28"


def landing_with(spark, source, changed):
    """A copy of the feeds in which ``changed`` replaces some of them."""
    folder = run_folder(spark, "landing")
    for spec in FEEDS:
        feed = spark.read.parquet(f"{source}/{spec.name}.parquet")
        changed.get(spec.name, lambda df: df)(feed).write.parquet(f"{folder}/{spec.name}.parquet")
    return folder


def rows(df, *without):
    return Counter(df.drop("ingestion_date", *without).collect())


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "odd")


def test_a_delivery_without_results_is_loaded(spark, landing):
    other_days = lambda df: df.where(F.col("file_date") != DAY)
    partial = landing_with(spark, landing, {"results": other_days, "circuits": other_days})
    report = {(r.feed, r.file_date): r for r in jobs.ingest_all(spark, partial).collect()}
    assert len(report) == 24
    assert report["results", DAY].batch_rows == 0
    assert report["results", DAY].table_rows == report["results", "2021-03-21"].table_rows
    assert report["circuits", DAY].table_rows == report["circuits", "2021-03-21"].table_rows > 0
    assert report["lap_times", DAY].batch_rows > 0
    whole = {(r.feed, r.file_date): r for r in jobs.ingest_all(spark, landing).collect()}
    assert report["lap_times", DAY] == whole["lap_times", DAY]


def test_a_delivery_comes_again(spark, landing):
    wh, feeds = Warehouse(run_folder(spark, "again")), [CIRCUITS, RESULTS, LAP_TIMES]
    ingest_deliveries(spark, wh, LandingSource(landing), feeds=feeds)
    before = [(read_processed(spark, wh, f).cache(), f) for f in feeds]
    first = [(rows(df), df.agg(F.max("ingestion_date")).first()[0]) for df, _ in before]
    ingest_deliveries(spark, wh, LandingSource(landing), feeds=feeds)
    for (content, written), (_, spec) in zip(first, before):
        spark.catalog.refreshByPath(wh.processed(spec.name))
        again = read_processed(spark, wh, spec)
        assert rows(again) == content
        assert again.agg(F.min("ingestion_date")).first()[0] > written
    corrected = landing_with(spark, landing, {"results": lambda df: df.withColumn("points", F.when(
        F.col("file_date") == "2021-04-18", (F.col("points") + 100).cast("float")).otherwise(F.col("points")))})
    ingest_deliveries(spark, wh, LandingSource(corrected), ["2021-04-18"], feeds=feeds)
    spark.catalog.refreshByPath(wh.processed("results"))
    results = read_processed(spark, wh, RESULTS)
    assert results.where("file_date = '2021-04-18' AND points < 100").isEmpty()
    assert results.count() == sum(first[1][0].values())


def test_validation_does_not_count_stored_rows(spark, monkeypatch):
    folder, counted, loaded = run_folder(spark, "landing"), [], []
    laps = [(1, 1, 1, 1, "1:30.000", 90000, DAY), (1, 1, 2, 1, None, None, DAY)]
    for spec in FEEDS:
        spark.createDataFrame(laps if spec is LAP_TIMES else [], spec.landing_schema).write.parquet(f"{folder}/{spec.name}.parquet")
    load = ingestion.load_feed

    def noted(session, wh, spec, batch, *args):
        loaded.append((spec.name, batch.count()))
        load(session, wh, spec, batch, *args)

    monkeypatch.setattr(ingestion, "load_feed", noted)
    monkeypatch.setattr(ingestion, "read_processed", lambda session, wh, spec: counted.append(spec.name) or read_processed(session, wh, spec))
    found = {r.column_name: (r.bad_rows, r.total_rows) for r in jobs.feed_validation(spark, folder).collect()}
    assert found == {"raceId": (0, 2), "driverId": (0, 2), "lap": (0, 2), "position": (0, 2), "time": (1, 2), "milliseconds": (1, 2)}
    assert loaded == [("lap_times", 2)]
    assert not counted
