"""The raw layer: every feed, all deliveries, queryable by name as the service sent it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock.session import checkpoint_root
from paddock.sinks.tables import ensure_layer
from paddock.sources.feeds import FEEDS, FeedSpec
from paddock.sources.readers import landing_path

LAYER = "raw"
#: Columns whose raw type differs from that of the landing files.
RAW_TYPES = {
    "circuits": {"lat": "CAST(lat AS STRING)", "lng": "CAST(lng AS STRING)", "alt": "CAST(alt AS STRING)"},
    "pit_stops": {"duration": "CASE WHEN duration RLIKE '^[0-9]+([.][0-9]+)?$' THEN CAST(duration AS DOUBLE) END"},
}


def register_feeds(spark: SparkSession, landing: str) -> list[str]:
    """Name the eight feeds as views ``raw.<feed>`` over all their deliveries; the files stay where they are."""
    ensure_layer(spark, LAYER, checkpoint_root(spark))
    names = []
    for spec in FEEDS:
        typed = RAW_TYPES.get(spec.name, {})
        fields = StructType.fromDDL(spec.landing_schema).names
        columns = ", ".join(f"{typed[c]} AS {c}" if c in typed else f"`{c}`" for c in fields)
        spark.sql(f"CREATE OR REPLACE VIEW {LAYER}.{spec.name} AS SELECT {columns} FROM parquet.`{landing_path(spark, landing, spec.name)}`")
        names.append(f"{LAYER}.{spec.name}")
    return names


def column_fill(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per delivery and column of a feed: rows, NULLs, null marks and distinct values.

    Values are counted before they are told apart, so a value that fills most
    rows costs no more than others.
    """
    cells = []
    for field in table.schema:
        if isinstance(field.dataType, StructType):
            cells += [(f"{field.name}.{inner.name}", inner.dataType) for inner in field.dataType]
        elif field.name != "file_date":
            cells.append((field.name, field.dataType))
    cell = lambda name, kind: F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                                       F.lit(isinstance(kind, StringType)).alias("is_text"))
    values = table.select("file_date", F.inline(F.array(*[cell(*c) for c in cells]))).groupBy(
        "file_date", "column_name", "is_text", "value").agg(F.count("*").alias("n"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return values.groupBy("file_date", "column_name").agg(
        F.sum("n").alias("total_rows"), count(F.col("value").isNull()).alias("nulls"),
        count(F.col("is_text") & F.col("value").isin("\\N", "")).alias("null_marks"),
        F.count("value").alias("distinct_values")).select(F.lit(spec.name).alias("feed"), "*")


def raw_feed_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Register the raw feeds by name and describe how each of their columns is filled in every delivery."""
    names = register_feeds(spark, landing)
    return reduce(DataFrame.unionByName, [column_fill(spark.table(n), spec) for n, spec in zip(names, FEEDS)])
