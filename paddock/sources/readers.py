"""Readers for feed deliveries.

Two layouts are supported, both read with the feed's declared schema:

* a landing zone of Parquet, one dataset per feed (``<landing>/<feed>.parquet``
  or ``<landing>/<feed>/``) carrying a ``file_date`` column that names the
  delivery; a delivery is a filter that Spark pushes into the Parquet scan;
* raw files as the service sends them, ``<raw>/<file_date>/<feed files>``:
  CSV with a header, folders of headerless CSV, JSON lines, and multi-line
  JSON documents or folders of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sinks.files import path_exists, stored_bytes
from paddock.sources.feeds import FeedSpec


#: Stored bytes of a feed for one task; lap times then come to some 700,000 rows.
TASK_BYTES = 4 << 20


def landing_path(spark: SparkSession, landing: str, name: str) -> str:
    """Path of a landing dataset: ``<name>.parquet`` if present, else ``<name>``."""
    candidate = f"{landing.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{landing.rstrip('/')}/{name}"


def read_landing(spark: SparkSession, spec: FeedSpec, landing: str) -> DataFrame:
    """Every delivery of a feed in the landing zone, with its declared schema."""
    return spark.read.schema(spec.landing_schema).parquet(landing_path(spark, landing, spec.name))


def task_count(spark: SparkSession, spec: FeedSpec, landing: str) -> int:
    """Tasks to deal a feed's rows to, so that what one task holds doesn't grow with the feed."""
    size = stored_bytes(spark, landing_path(spark, landing, spec.name))
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def read_table(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """A landing dataset that is not a feed (schema taken from the files)."""
    return spark.read.parquet(landing_path(spark, landing, name))


def read_delivery(spark: SparkSession, spec: FeedSpec, landing: str, file_date: str) -> DataFrame:
    """One delivery of a feed from the landing zone."""
    return read_landing(spark, spec, landing).filter(F.col("file_date") == F.lit(file_date))


def deliveries(spark: SparkSession, spec: FeedSpec, landing: str) -> list[str]:
    """Dates of the deliveries present for a feed, oldest first.

    Only the distinct partition values come back to the driver.
    """
    rows = read_landing(spark, spec, landing).select("file_date").distinct().collect()
    return sorted(r.file_date for r in rows if r.file_date is not None)


def read_raw(spark: SparkSession, spec: FeedSpec, raw_root: str, file_date: str) -> DataFrame:
    """One delivery of a feed as raw files under ``<raw_root>/<file_date>/``.

    The declared schema is applied by position for CSV and by name for JSON;
    an unreadable field becomes NULL and its row is kept.
    """
    path = f"{raw_root.rstrip('/')}/{file_date}/{spec.raw_path}"
    reader = spark.read.schema(spec.raw_schema).options(**spec.raw_options)
    df = reader.csv(path) if spec.raw_format == "csv" else reader.json(path)
    return df.withColumn("file_date", F.lit(file_date))


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = False,
             infer: bool = False) -> DataFrame:
    """CSV file, folder or glob: declared schema, inferred types, or all text (``_c0``...)."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False) -> DataFrame:
    """JSON lines, or multi-line documents, with a declared or inferred schema."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


RAW_TABLE_SCHEMAS = {
    # Raw-layer tables keep coordinates as text, unlike the typed ingestion.
    "circuits": ("circuitId INT, circuitRef STRING, name STRING, location STRING, country STRING, "
                 "lat STRING, lng STRING, alt STRING, url STRING"),
}


def register_raw_table(spark: SparkSession, name: str, spec: FeedSpec, path: str, schema: str | None = None,
                       database: str | None = None) -> str:
    """Create a catalog table over raw feed files in place and return its name."""
    qualified = f"{database}.{name}" if database else name
    options = {"path": path}
    for key, value in spec.raw_options.items():
        options[key] = str(value).lower() if isinstance(value, bool) else str(value)
    option_text = ", ".join(f"{k} '{v}'" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({schema or spec.raw_schema}) USING {spec.raw_format} "
              f"OPTIONS ({option_text})")
    return qualified
