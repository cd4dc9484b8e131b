"""Tables and views: managed, external, declared, attached, appended, and the three view scopes."""

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paddock.session import checkpoint_root
from paddock.sinks import tables
from paddock.sinks.tables import (
    append,
    attach_table,
    create_table,
    current_content,
    read_back,
    replace_partitions,
    replace_table,
    save_table,
    staged_rewrite,
    write_path,
)


def test_managed_and_external_tables(spark):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    save_table(df, "managed_numbers")
    assert spark.table("managed_numbers").count() == 5
    path = tempfile.mkdtemp(prefix="ext-")
    save_table(df, "external_numbers", path=os.path.join(path, "t"))
    spark.sql("DROP TABLE external_numbers")
    assert spark.read.parquet(os.path.join(path, "t")).count() == 5


def test_declared_table_then_insert(spark):
    create_table(spark, "declared_scores", "race_id BIGINT, score INT")
    spark.createDataFrame([(1, 10)], "race_id BIGINT, score INT").write.insertInto("declared_scores")
    assert spark.table("declared_scores").collect()[0].score == 10


def test_attach_partitioned_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="att-"), "t")
    write_path(spark.createDataFrame([(1, 2020), (2, 2021)], "k BIGINT, race_year INT"), path, ["race_year"])
    attach_table(spark, "attached_years", path, partitioned=True)
    assert spark.table("attached_years").count() == 2


def test_append_keeps_duplicates_and_partition_replace_keeps_others(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="app-"), "t")
    rows = spark.createDataFrame([(1, 1), (2, 2)], "k BIGINT, p INT")
    append(rows, path, ["p"])
    append(rows, path, ["p"])
    assert read_back(spark, path).count() == 4
    replace_partitions(spark, spark.createDataFrame([(9, 1)], "k BIGINT, p INT"), path, ["p"])
    assert sorted(tuple(r) for r in read_back(spark, path).select("k", "p").collect()) == [(2, 2), (2, 2), (9, 1)]


def test_whole_rewrite_drops_emptied_partitions(spark):
    root = tempfile.mkdtemp(prefix="rw-")
    path = os.path.join(root, "t")
    write_path(spark.createDataFrame([(1, 1), (2, 2)], "k BIGINT, p INT"), path, ["p"])
    kept = read_back(spark, path).filter(F.col("p") == 1)
    staged_rewrite(spark, kept, path, os.path.join(root, "stage"), ["p"], whole=True)
    assert sorted(n for n in os.listdir(path) if n.startswith("p=")) == ["p=1"]


def test_view_scopes(spark):
    spark.range(3).createOrReplaceTempView("local_view")
    spark.range(4).createOrReplaceGlobalTempView("shared_view")
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM global_temp.shared_view").first()[0] == 4
    assert not other.catalog.tableExists("local_view")
    spark.sql("CREATE OR REPLACE VIEW stored_view AS SELECT id FROM range(2)")
    assert spark.table("stored_view").count() == 2


def test_layers_ctas_and_positional_insert(spark):
    from paddock.sinks.tables import ensure_layer, insert_into

    root = tempfile.mkdtemp(prefix="layers-")
    layer = ensure_layer(spark, "presentation_test", root)
    spark.sql(f"CREATE TABLE {layer}.by_year (k BIGINT, v STRING, race_year INT) USING parquet "
              "PARTITIONED BY (race_year)")
    rows = spark.createDataFrame([(2020, 1, "a"), (2021, 2, "b")], "race_year INT, k BIGINT, v STRING")
    insert_into(spark, rows, f"{layer}.by_year")
    insert_into(spark, spark.createDataFrame([(2021, 3, "c")], "race_year INT, k BIGINT, v STRING"),
                f"{layer}.by_year", overwrite=True)
    got = sorted(tuple(r) for r in spark.table(f"{layer}.by_year").collect())
    assert got == [(1, "a", 2020), (3, "c", 2021)]
    spark.sql(f"CREATE TABLE {layer}.copy AS SELECT * FROM {layer}.by_year WHERE race_year = 2020")
    assert spark.table(f"{layer}.copy").count() == 1
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_stop_between_stage_and_commit_is_repaired_by_rerun(spark):
    from paddock.operators.changes import upsert
    from paddock.sinks.files import write_marker
    from paddock.sinks.tables import STAGED, read_partitions, upsert_table

    root = tempfile.mkdtemp(prefix="stop-")
    target, staging = os.path.join(root, "t"), os.path.join(root, "stage")
    schema = "k BIGINT, v STRING, p INT"
    write_path(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), target, ["p"])
    batch = spark.createDataFrame([(1, "a2", 1), (3, "c", 1)], schema)
    # First phase only, as if the run stopped right after staging.
    current = read_partitions(spark, target, ["p"], [(1,)], batch.schema)
    write_path(upsert(current, batch, ["k"]), staging, ["p"])
    write_marker(spark, os.path.join(staging, STAGED), "staged")
    assert sorted(tuple(r) for r in read_back(spark, target).collect()) == [(1, "a", 1), (2, "b", 2)]
    # The rerun finds the stage and commits it.
    upsert_table(spark, batch, target, ["k"], staging, ["p"])
    got = sorted(tuple(r) for r in read_back(spark, target).select("k", "v", "p").collect())
    assert got == [(1, "a2", 1), (2, "b", 2), (3, "c", 1)]
    assert not os.path.exists(staging)


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "uuid() AS text", "IF(id < 10, 2020, 2021) AS race_year")
        write_path(rows, str(tmp_path / "t"), ["race_year"])
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "t" / "race_year=2021").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://head:7077", _jsc=SimpleNamespace(
        sc=lambda: SimpleNamespace(getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))))
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_full_refresh_is_seen_whole_or_not_at_all(spark, monkeypatch):
    target = os.path.join(checkpoint_root(spark), "refreshed")
    read = lambda: sorted(r.id for r in spark.read.parquet(current_content(spark, target)).collect())
    replace_table(spark.range(3), target)
    held = spark.read.parquet(current_content(spark, target))
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, target)
    assert read() == [0, 1, 2]

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "write_marker", stop)
        replace_table(spark.range(5), target)
    assert read() == [0, 1, 2]
    replace_table(spark.range(4).withColumn("more", F.lit(1)), target)
    # A query that was planned before the refresh still finds its rows.
    assert read() == [0, 1, 2, 3] and held.count() == 3
