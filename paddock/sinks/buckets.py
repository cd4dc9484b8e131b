"""Keyed tables in hash buckets, changed by small files without a full copy.

A change file touches few keys, so only the buckets of those keys are read and
written again. Each version writes its buckets to a folder of its own and then
a small file that names, for every bucket, the version that holds it. Nothing
is overwritten: readers see the old table until that file is there, a stopped
run is simply repeated, and earlier versions can still be read.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.changes import assert_unique_keys, delete_where
from paddock.sinks.files import list_names, read_marker, write_marker
from paddock.sinks.tables import write_path

BUCKET = "key_bucket"
#: Buckets of a new table; one should hold a few hundred MB at full size.
BUCKETS = 16


class BucketedTable:
    """A table with one row per ``key``, in versions numbered from 1 upwards; version 0 is empty."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = BUCKETS):
        """``buckets`` counts for a new table only; an existing one keeps its own number."""
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        latest = self._contents(self.latest_version())
        self.buckets = latest["buckets"] if latest else buckets

    def versions(self) -> list[int]:
        """Versions that were written completely."""
        return [int(name) for name in list_names(self.spark, f"{self.path}/_versions") if read_marker(self.spark, self._marker(int(name)))]

    def latest_version(self) -> int:
        """The last complete version (0 for a table without any)."""
        for name in reversed(list_names(self.spark, f"{self.path}/_versions")):
            if self._contents(int(name)):  # one that is just being written is empty
                return int(name)
        return 0

    def read(self, version: int | None = None) -> DataFrame:
        """The rows as of a version, the latest one by default."""
        version = self.latest_version() if version is None else version
        contents = self._contents(version)
        if version and not contents:
            raise ValueError(f"version {version} does not exist")
        return self._read_buckets(contents["held"] if contents else {})

    def merge(self, rows: DataFrame, version: int, deleted: Column | None = None) -> list[int]:
        """Write a version: the one before it with ``rows`` upserted; those for which ``deleted`` is TRUE remove their key instead.

        Returns the buckets written. A version that is complete already is left
        alone, so a repeated change file or micro-batch changes nothing. Two
        rows with the same key are an error; rows without a key are too.
        """
        latest = self.latest_version()
        if version <= latest:
            return []
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias(BUCKET)
        missing = F.raise_error(F.lit(f"a row has no {self.key}"))
        rows = assert_unique_keys(rows, [self.key]).withColumn(self.key, F.coalesce(self.key, missing)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r[0] for r in rows.select(bucket).distinct().collect())
            contents = self._contents(latest) or {"buckets": self.buckets, "held": {}}
            held = contents["held"]
            before = self._read_buckets({b: v for b, v in held.items() if int(b) in touched})
            kept = before.join(rows.select(self.key), [self.key], "left_anti")
            added = rows if deleted is None else delete_where(rows, deleted)
            write_path(kept.unionByName(added.select(*before.columns)).select("*", bucket), self._folder(version), [BUCKET])
        finally:
            rows.unpersist()
        # A touched bucket without rows has no folder.
        filled = set(list_names(self.spark, self._folder(version)))
        held = {b: v for b, v in held.items() if int(b) not in touched} | {str(b): version for b in touched if f"{BUCKET}={b}" in filled}
        write_marker(self.spark, self._marker(version), json.dumps({"buckets": self.buckets, "held": held}))
        return touched

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _marker(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}"

    def _contents(self, version: int) -> dict | None:
        text = read_marker(self.spark, self._marker(version)) if version else None
        return json.loads(text) if text else None

    def _read_buckets(self, held: dict[str, int]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self._folder(v)}/{BUCKET}={b}" for b, v in held.items()])
