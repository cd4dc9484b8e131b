"""Queries over the processed driver list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.expressions import joined, token
from paddock.operators.ranking import rank_by_counting


def nationality_driver_counts(drivers: DataFrame, more_than: int = 100) -> DataFrame:
    """Nationalities (exact text) held by more than ``more_than`` drivers, largest first."""
    counts = drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("driver_count"))
    return counts.filter(F.col("driver_count") > more_than).orderBy(F.col("driver_count").desc())


def youngest_drivers(drivers: DataFrame) -> DataFrame:
    """Drivers born on the latest date of birth, all ties (a semi join to a one-row maximum)."""
    latest = drivers.agg(F.max("date_of_birth").alias("date_of_birth"))
    return drivers.join(latest, ["date_of_birth"], "left_semi").select(
        "driver_id", "name", "date_of_birth", "nationality")


def driver_age_rank(drivers: DataFrame) -> DataFrame:
    """Rank within each nationality from youngest to oldest; NULL dates last.

    Ranked by counting drivers per (nationality, date) first, so a
    nationality holding most drivers is never sorted whole in one task.
    """
    rows = drivers.select("nationality", "driver_id", "name", "date_of_birth")
    return rank_by_counting(rows, "age_rank", ["nationality"], "date_of_birth", descending=True)


def driver_name_parts(drivers: DataFrame) -> DataFrame:
    """Name pieces split at single spaces, a combined ref-code and birth date forms."""
    dob = F.col("date_of_birth")
    return drivers.select(
        "driver_id",
        token("name", " ", 0).alias("forename"),
        token("name", " ", 1).alias("surname"),
        joined("driver_ref", "code", separator="-").alias("new_driver_ref"),
        F.date_format(dob, "dd-MM-yyyy").alias("formatted_date"),
        F.date_add(dob, 10).alias("added_date"),
        F.month(dob).alias("birth_month"),
    )
