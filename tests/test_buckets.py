"""Tables in hash buckets: small changes rewrite few buckets, and every version stays readable."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import driver_master, jobs
from paddock.sinks.buckets import BucketedTable
from paddock.sinks.files import list_names, write_marker
from paddock.sources.readers import read_table
from tests.compare import rows_of

SCHEMA = "id BIGINT, name STRING"


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(spark, str(tmp_path / "table"), SCHEMA, "id", buckets=8)


def people(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_a_change_rewrites_only_its_bucket(spark, table):
    # Made-up names.
    table.merge(people(spark, *((i, f"n{i}") for i in range(100))), 1)
    assert len(table.merge(people(spark, (7, None)), 2)) == 1
    assert len([n for n in list_names(spark, f"{table.path}/version=2") if n.startswith("key_bucket=")]) == 1
    want = {i: f"n{i}" for i in range(100)}
    assert dict(map(tuple, table.read(1).collect())) == want
    assert dict(map(tuple, table.read().collect())) == want | {7: None}


def test_deletes_can_empty_a_bucket_and_the_table(spark, table):
    table.merge(people(spark, (1, "a"), (2, "b")), 1)
    table.merge(people(spark, (1, None), (3, None)), 2, deleted=F.lit(True))
    assert table.read().collect() == [(2, "b")]
    table.merge(people(spark, (2, "gone"), (3, "gone")), 3, deleted=F.col("name") == "gone")
    assert table.read().isEmpty() and table.versions() == [1, 2, 3]
    table.merge(people(spark, (1, "d")), 4)
    assert table.read().collect() == [(1, "d")]


def test_repeated_and_stopped_versions(spark, table):
    table.merge(people(spark, (1, "a")), 1)
    assert table.merge(people(spark, (1, "again")), 1) == []
    # A run that stopped after writing its buckets, or while naming them, has changed nothing.
    people(spark, (1, "half")).write.parquet(f"{table.path}/version=2/key_bucket=0")
    write_marker(spark, f"{table.path}/_versions/00000002")
    reopened = BucketedTable(spark, table.path, SCHEMA, "id", buckets=3)
    assert reopened.buckets == 8 and reopened.read().collect() == [(1, "a")]
    reopened.merge(people(spark, (5, "b")), 2)
    assert sorted(reopened.read().collect()) == [(1, "a"), (5, "b")]
    with pytest.raises(ValueError):
        reopened.read(3)


def test_rows_that_share_or_lack_a_key_are_refused(spark, table):
    for rows in ([(1, "a"), (1, "b")], [(None, "a")]):
        with pytest.raises(Exception, match="one target row|has no id"):
            table.merge(people(spark, *rows), 1)
    assert table.latest_version() == 0


def test_every_version_of_the_driver_master(spark, data_dir, tmp_path):
    updates = read_table(spark, os.path.join(data_dir, "odd"), "driver_updates")
    winners = driver_master.winners(updates).cache()
    master = BucketedTable(spark, str(tmp_path / "master"), driver_master.MASTER_SCHEMA, "driver_id")
    last = driver_master.last_version(spark, updates)
    for version in range(1, last + 1):
        driver_master.store_file(master, winners.filter(F.col("version") == version), version)
    for version in (1, last // 2, last):
        columns = ["driver_id", *driver_master.VALUES]
        assert rows_of(master.read(version), columns) == rows_of(driver_master.as_of_version(spark, updates, version), columns)
    assert rows_of(master.read()) == rows_of(driver_master.current_master(updates))


def test_driver_stream_in_several_micro_batches(spark, data_dir, tmp_path):
    from paddock.streaming.loads import driver_updates_stream

    landing = os.path.join(data_dir, "odd")
    read_table(spark, landing, "driver_updates").repartition(3).write.parquet(str(tmp_path / "driver_updates.parquet"))
    assert rows_of(driver_updates_stream(spark, str(tmp_path), files_per_trigger=1)) == rows_of(jobs.driver_updates_merge(spark, landing))
