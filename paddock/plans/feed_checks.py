"""Checks of raw feeds before anything is loaded: fields that changed, and how text columns are filled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructType

from paddock.sources.feeds import FeedSpec
from paddock.sources.readers import read_landing

#: Kinds of JSON values that each kind of declared field may hold, besides null.
KINDS = {"whole": ["whole"], "number": ["whole", "number"], "object": ["object"], "text": ["text"]}


def _declared(spark: SparkSession, spec: FeedSpec) -> StructType:
    return spark.createDataFrame([], spec.raw_schema).schema


def _kind_of(data_type) -> str:
    kinds = {IntegralType: "whole", FractionalType: "number", StructType: "object"}
    return next((kind for base, kind in kinds.items() if isinstance(data_type, base)), "text")


def read_undeclared(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines without a declared schema: ``fields`` by name, or the line itself in ``unreadable``.

    A line is readable if it is one whole JSON object.
    """
    lines = spark.read.text(path)
    # Between brackets, whatever follows the object makes the line unreadable too.
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<map<string,variant>>")
    fields = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
    return lines.select(fields.alias("fields"), F.col("value").alias("line")).select(
        "fields", F.when(F.col("fields").isNull(), F.col("line")).alias("unreadable"))


def delivery_drift(spark: SparkSession, raw_root: str, spec: FeedSpec, file_date: str) -> DataFrame:
    """What one delivery's raw JSON lines have that the declared schema doesn't expect, with the number of lines.

    ``lost`` is a declared field that no readable line has, ``new`` an
    undeclared one, ``retyped`` a declared one with values of another kind;
    ``unreadable`` lines have no field.
    """
    lines = read_undeclared(spark, f"{raw_root}/{file_date}/{spec.raw_path}")
    schema = F.schema_of_variant("value")
    kind = (F.when(schema == "VOID", "null").when(schema.startswith("OBJECT"), "object").when(schema == "STRING", "text")
            .when((schema == "BIGINT") | schema.endswith(",0)"), "whole").when(schema.startswith("DECIMAL") | (schema == "DOUBLE"), "number").otherwise("other"))
    readable = F.col("fields").isNotNull()
    # The entry without a name counts the lines themselves.
    entries = lines.select(readable.alias("readable"), F.explode_outer("fields").alias("field", "value")).select("readable", "field", kind.alias("kind"))
    entries = entries.where("field is not null").unionByName(lines.select(readable.alias("readable"), F.lit(None).cast("string").alias("field"), F.lit("line").alias("kind")))
    counts = entries.groupBy("readable", "field", "kind").agg(F.count("*").alias("n"))
    declared = spark.createDataFrame([(f.name, KINDS[_kind_of(f.dataType)]) for f in _declared(spark, spec)], "field STRING, fits ARRAY<STRING>")
    named = counts.where("field is not null").join(declared, "field", "left")
    new = named.where("fits is null").groupBy("field").agg(F.sum("n").alias("records")).withColumn("finding", F.lit("new"))
    strange = (F.col("kind") != "null") & ~F.array_contains("fits", F.col("kind"))
    retyped = named.where(strange).groupBy("field").agg(F.sum("n").alias("records")).withColumn("finding", F.lit("retyped"))
    whole = counts.where("field is null and readable").select(F.col("n").alias("records"))
    lost = declared.join(counts.where("field is not null"), "field", "left_anti").select("field").crossJoin(whole).withColumn("finding", F.lit("lost"))
    bad = counts.where("field is null and not readable").select("field", F.col("n").alias("records"), F.lit("unreadable").alias("finding"))
    found = reduce(DataFrame.unionByName, [new, retyped, lost, bad])
    return found.select(F.lit(spec.name).alias("feed"), F.lit(file_date).alias("file_date"), "finding", "field", "records")


def schema_drift(spark: SparkSession, raw_root: str, specs: Sequence[FeedSpec], dates: Sequence[str]) -> DataFrame:
    """New, lost and retyped fields and unreadable lines of the feeds' deliveries under ``raw_root``."""
    return reduce(DataFrame.unionByName, [delivery_drift(spark, raw_root, spec, day) for spec in specs for day in dates])


def _texts(schema: StructType, prefix: str = "") -> list[str]:
    """Names of all text columns, those inside structs with a dot."""
    names = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            names += _texts(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, StringType):
            names.append(prefix + field.name)
    return names


def text_column_profile(spark: SparkSession, landing: str, specs: Sequence[FeedSpec]) -> DataFrame:
    """How every text column of every delivery is filled: extremes, lengths, outer blanks and spelling variants.

    Equal values are counted first, so that a frequent one costs a row for each
    task. ``variants`` counts distinct values that another one equals but for
    outer blanks and letter case.
    """
    parts = []
    for spec in specs:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in _texts(_declared(spark, spec))])
        parts.append(read_landing(spark, spec, landing).select(F.lit(spec.name).alias("feed"), "file_date", F.inline(pairs)))
    column = ["feed", "file_date", "column_name"]
    values = reduce(DataFrame.unionByName, parts).where("value is not null").groupBy(*column, "value").agg(F.count("*").alias("n"))
    padded = F.col("value").startswith(" ") | F.col("value").endswith(" ")
    forms = values.groupBy(*column, F.lower(F.trim("value")).alias("form")).agg(
        F.sum("n").alias("filled"), F.min("value").alias("min_text"), F.max("value").alias("max_text"), F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"), F.sum(F.when(padded, F.col("n")).otherwise(0)).alias("padded"), F.count("*").alias("spellings"))
    return forms.groupBy(*column).agg(
        F.sum("filled").alias("filled"), F.min("min_text").alias("min_text"), F.max("max_text").alias("max_text"), F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"), F.sum("padded").alias("padded"), F.sum(F.when(F.col("spellings") > 1, F.col("spellings")).otherwise(0)).alias("variants"))
