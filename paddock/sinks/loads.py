"""Fact tables that are changed race by race, by adding files.

A delivery of new and corrected rows touches few races, but these are spread
over most partitions. So a load adds the rows of every race that it touches,
merged with the rows stored before, and leaves all other files as they are.
Each row carries the number of its load, and the last load of a race counts.

A load is seen once its marker is there; what a stopped run left is passed over.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.operators.changes import upsert
from paddock.sinks.files import list_names, path_exists, write_marker
from paddock.sinks.tables import append, read_back, read_partitions, table_exists, touched_partitions, write_path

LOAD = "load_number"


def finished_loads(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the loads that a reader of the table sees."""
    return [int(name) for name in list_names(spark, f"{path}/_loads/finished")]


def _replaced(path: str) -> str:
    """Folder of the races that loads wrote anew; it has the table's partition columns, but only one partition is in use."""
    return f"{path}/_loads/replaced"


def _standing(spark: SparkSession, path: str, rows: DataFrame, group: str) -> DataFrame:
    """Rows of finished loads that no later load has written anew."""
    finished = finished_loads(spark, path)
    rows = rows.where(F.col(LOAD).isNull() | F.col(LOAD).isin(finished)) if finished else rows.where(F.col(LOAD).isNull())
    if path_exists(spark, _replaced(path)):
        replaced = read_back(spark, _replaced(path), f"{group} BIGINT, {LOAD} BIGINT").where(F.col(LOAD).isin(finished))
        last = replaced.groupBy(group).agg(F.max(LOAD).alias("last_load"))
        rows = rows.join(last, group, "left").where(F.col("last_load").isNull() | (F.col(LOAD) == F.col("last_load")) | F.col(group).isNull())
    return rows


def groups_since(spark: SparkSession, path: str, group: str, known: Sequence[int]) -> DataFrame:
    """The groups that finished loads other than the ``known`` ones wrote anew; all others are as they were."""
    new = [n for n in finished_loads(spark, path) if n not in known]
    notes = read_back(spark, _replaced(path), f"{group} BIGINT, {LOAD} BIGINT")
    return notes.where(F.col(LOAD).isin(new)).select(group).distinct()


def _stored(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(LOAD, LongType())])


def read_loads(spark: SparkSession, path: str, schema: StructType, group: str, partition_by: Sequence[str] = (),
               partitions: list[tuple] | None = None) -> DataFrame:
    """The rows of a table as all finished loads leave them; with ``partitions``, only theirs are read."""
    stored = _stored(schema)
    rows = read_back(spark, path, stored) if partitions is None else read_partitions(spark, path, partition_by, partitions, stored)
    return _standing(spark, path, rows, group).select(*schema.names)


def loads_query(spark: SparkSession, path: str, group: str) -> str:
    """SQL text for the same rows, as of now."""
    finished = ", ".join(map(str, finished_loads(spark, path)))
    query = f"SELECT * EXCEPT ({LOAD}) FROM parquet.`{path}` AS t WHERE {LOAD} IN ({finished})"
    if path_exists(spark, _replaced(path)):
        query += (f" AND NOT EXISTS (SELECT 1 FROM parquet.`{_replaced(path)}` AS r"
                  f" WHERE r.{group} = t.{group} AND r.{LOAD} > t.{LOAD} AND r.{LOAD} IN ({finished}))")
    return query


def upsert_groups(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], group: str,
                  partition_by: Sequence[str]) -> list[tuple] | None:
    """Upsert a batch by key, where ``group`` is part of the key and determines the partition.

    Returns the partitions that the batch touches, None for a first load. The
    batch comes clustered by partition.
    """
    finished = finished_loads(spark, path)
    # Loads are numbered by their time, so that a stopped one never shares its number.
    load = max([time.time_ns() // 1000, *[n + 1 for n in finished]])
    numbered = lambda rows: rows.withColumn(LOAD, F.lit(load).cast("bigint"))
    if not finished and not table_exists(spark, path):
        write_path(numbered(batch), path, partition_by, mode="append", clustered=True)
        write_marker(spark, f"{path}/_loads/finished/{load}", "finished")
        return None
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    # Kept apart, the groups have a measured size. By the size of the batch, the join below would shuffle the whole table.
    places = batch.select(group, *partition_by).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = touched_partitions(places, partition_by)
        if touched:
            groups = places.select(group)
            stored = read_loads(spark, path, batch.schema, group, partition_by, touched).join(groups, group, "left_semi")
            # A few rows for each of many partitions: one task for all of them would write file after file.
            rows = numbered(upsert(stored.select(*batch.columns), batch, keys)).repartition(len(touched), *partition_by)
            write_path(rows, path, partition_by, mode="append", clustered=True)
            # Every reader takes all notes, so they are not spread over the table's partitions.
            append(numbered(groups).withColumns({c: F.lit(0) for c in partition_by}), _replaced(path), partition_by)
            write_marker(spark, f"{path}/_loads/finished/{load}", "finished")
        return touched
    finally:
        places.unpersist()
        batch.unpersist()
