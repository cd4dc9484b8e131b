"""Writing tables as Parquet folders, with or without a catalog entry.

Parquet has no transaction log, so every change that reads its own target is
done in two phases: the new content is first written to a staging folder
(which also cuts the lineage back to the target), and only then copied over
the target, partition by partition where the table is partitioned. A stopped
run can redo the second phase from the staging folder, so a half-written
target is always repaired before anything reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.changes import upsert as merge_upsert
from paddock.sinks.files import list_names, path_exists, read_marker, remove_own, write_marker

STAGED = "_STAGED"
CURRENT = "_current"


def read_back(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a written table; with a schema, an empty or missing folder reads as empty."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_path(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
               dynamic: bool = False, clustered: bool = False) -> None:
    """Write a DataFrame as Parquet, one folder per partition value if asked.

    Rows are clustered by the partition columns first so that each task
    writes few files per partition, and a partition too large for one task is
    split among several; ``clustered=True`` says the input is already laid out
    that way (a staged copy), which saves the shuffle.
    """
    if partition_by and not clustered:
        # Splitting needs adaptive execution, which Spark turns off inside a stream's micro-batches.
        adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        df = df.hint("rebalance", *partition_by) if adaptive else df.repartition(*partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        # Stated on every write, so a session-wide setting cannot turn a whole
        # rewrite into a partial one (or the reverse).
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table's rows and schema (full refresh) without a moment in which it is incomplete.

    The new content goes to a folder of its own; a small file then names that
    folder as the current one. Readers see the old table until then, also if
    the write stops halfway. Earlier contents stay on disk.
    """
    spark = df.sparkSession
    names = list_names(spark, f"{path}/{CURRENT}")
    folder = f"content-{uuid.uuid4().hex[:12]}"
    write_path(df, f"{path}/{folder}")
    write_marker(spark, f"{path}/{CURRENT}/{len(names):08d}", folder)


def current_content(spark: SparkSession, path: str) -> str:
    """Folder that holds a table's rows: the last one named, or the path itself for tables that are changed in place."""
    for name in reversed(list_names(spark, f"{path}/{CURRENT}")):
        if folder := read_marker(spark, f"{path}/{CURRENT}/{name}"):  # one that is just being written is empty
            return f"{path}/{folder}"
    return path


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows, keeping duplicates."""
    write_path(df, path, partition_by, mode="append")


def staged_rewrite(spark: SparkSession, new_content: DataFrame, target: str, staging: str,
                   partition_by: Sequence[str] = (), whole: bool = False, touched: Sequence[tuple] = ()) -> None:
    """Replace a target's content with ``new_content`` in two phases.

    ``whole=False`` replaces only the partitions present in ``new_content``,
    and empties those of ``touched`` that are absent from it; ``whole=True``
    replaces the whole table, so partitions that have no rows left disappear.
    ``staging`` must be a folder owned by this load.
    """
    if not is_staged(spark, staging):
        write_path(new_content, staging, partition_by, mode="overwrite")
        write_marker(spark, f"{staging}/{STAGED}", "staged")
    commit_staged(spark, target, staging, new_content.schema, partition_by, whole, touched)


def is_staged(spark: SparkSession, staging: str) -> bool:
    """Whether a stopped run left a complete stage that is still to be copied."""
    return read_marker(spark, f"{staging}/{STAGED}") is not None


def commit_staged(spark: SparkSession, target: str, staging: str, schema: StructType,
                  partition_by: Sequence[str] = (), whole: bool = False, touched: Sequence[tuple] = ()) -> None:
    """Second phase: copy a staged result over its target, then drop the stage."""
    staged = spark.read.schema(schema).parquet(staging)
    write_path(staged, target, partition_by, mode="overwrite", dynamic=bool(partition_by) and not whole,
               clustered=True)
    if touched:
        filled = set(list_names(spark, staging))
        empty_partitions(spark, target, partition_by, [v for v in touched if partition_dir(partition_by, v) not in filled], schema)
    remove_own(spark, staging)


def empty_partitions(spark: SparkSession, target: str, partition_by: Sequence[str], values: Sequence[tuple],
                     schema: StructType | str) -> None:
    """Leave no row in the given partitions that exist; an overwrite by partition skips those it has no rows for."""
    present = set(list_names(spark, target))
    nothing = spark.createDataFrame([], schema).drop(*partition_by)
    for folder in (partition_dir(partition_by, v) for v in values):
        if folder in present:
            write_path(nothing, f"{target}/{folder}")


def touched_partitions(batch: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """Distinct partition values of a batch; only these small values reach the driver."""
    return [tuple(r) for r in batch.select(*partition_by).distinct().collect()]


def partition_filter(partition_by: Sequence[str], values: list[tuple]):
    """Predicate selecting the given partitions; Spark prunes folders with it."""
    if len(partition_by) == 1:
        return F.col(partition_by[0]).isin([v[0] for v in values])
    cond = F.lit(False)
    for value in values:
        term = F.lit(True)
        for name, v in zip(partition_by, value):
            term = term & (F.col(name) == F.lit(v))
        cond = cond | term
    return cond


def partition_dir(partition_by: Sequence[str], value: tuple) -> str:
    """Relative folder of one partition, as Spark names it (NULL has a reserved name)."""
    parts = []
    for name, v in zip(partition_by, value):
        parts.append(f"{name}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}")
    return "/".join(parts)


def read_partitions(spark: SparkSession, target: str, partition_by: Sequence[str], values: list[tuple],
                    schema: StructType | str) -> DataFrame:
    """Read only the given partitions of a table by their folders.

    Only those folders are listed, so the cost follows the partitions touched,
    not the size of the table. Partitions without a folder yet are skipped.
    """
    present = set(list_names(spark, target)) if len(partition_by) == 1 else None
    paths = []
    for value in values:
        rel = partition_dir(partition_by, value)
        if present is None or rel in present:
            paths.append(f"{target}/{rel}")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target).parquet(*paths)


def upsert_table(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str], staging: str,
                 partition_by: Sequence[str] = (), clustered: bool = False) -> list[tuple] | None:
    """Create the table from the batch on first load, else upsert the batch into it.

    A matching row (keys equal, NULL never matching) is replaced whole, new keys
    are inserted and rows outside the batch stay. With partitions, the merge key
    must determine the partition (see ``places`` for keys that can move); only
    the partitions the batch touches are read and rewritten, and their values
    are returned (None after a first load, which touches all there are).
    ``clustered`` says the batch is already hash-partitioned by the partition
    columns, so a first load writes it without a new shuffle.
    """
    if not table_exists(spark, target) and not is_staged(spark, staging):
        write_path(batch, target, partition_by, mode="overwrite", clustered=clustered)
        return None
    # The batch feeds several jobs (its partition values, then the write); keep
    # it rather than recompute its de-duplication and joins.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not partition_by:
            current = spark.read.schema(batch.schema).parquet(target)
            staged_rewrite(spark, merge_upsert(current, batch, keys), target, staging)
            return None
        values = touched_partitions(batch, partition_by)
        if values:
            current = read_partitions(spark, target, partition_by, values, batch.schema)
            staged_rewrite(spark, merge_upsert(current, batch, keys), target, staging, partition_by)
        return values
    finally:
        batch.unpersist()


def replace_partitions(spark: SparkSession, batch: DataFrame, target: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in the batch; others keep their files."""
    if not table_exists(spark, target):
        write_path(batch, target, partition_by, mode="overwrite")
        return
    write_path(batch, target, partition_by, mode="overwrite", dynamic=True)


def create_table(spark: SparkSession, name: str, schema: str, path: str | None = None,
                 partition_by: Sequence[str] = ()) -> None:
    """Declare a typed Parquet table to be loaded later (no-op if it exists)."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts}{location}")


def attach_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Make existing Parquet files queryable by name."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def save_table(df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Save a catalog table: managed without a path, external with one."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def ensure_layer(spark: SparkSession, name: str, root: str) -> str:
    """Create the database of one layer (raw, processed, presentation) at a chosen location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root.rstrip('/')}/{name}'")
    return name


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order a DataFrame's columns as a target lists them (partition columns last) for a positional insert."""
    return df.select(*columns)


def insert_into(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Positional insert into a catalog table, keeping duplicates; columns are aligned by name first.

    With ``overwrite`` on a partitioned table, only the partitions present in
    ``df`` are replaced: the session's partition overwrite mode is set to
    dynamic for the statement and restored afterwards.
    """
    aligned = align_columns(df, spark.table(table).columns)
    if not overwrite:
        aligned.write.insertInto(table)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        aligned.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def replace_groups(spark: SparkSession, batch: DataFrame, target: str, group_keys: Sequence[str], staging: str,
                   partition_by: Sequence[str]) -> None:
    """Replace whole groups (e.g. races): each group in the batch ends with exactly the batch's rows.

    Partitions stay coarse (a group-id range, not one folder per group): the
    partitions the batch touches are rewritten as their rows of other groups
    plus the batch, in two phases; partitions the batch does not touch keep
    their files.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not table_exists(spark, target) and not is_staged(spark, staging):
            write_path(batch, target, partition_by, mode="overwrite")
            return
        values = touched_partitions(batch, partition_by)
        if not values:
            return
        current = read_partitions(spark, target, partition_by, values, batch.schema)
        kept = current.join(batch.select(*group_keys).distinct(), list(group_keys), "left_anti")
        staged_rewrite(spark, kept.unionByName(batch), target, staging, partition_by)
    finally:
        batch.unpersist()
