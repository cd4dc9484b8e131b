"""Cross-era rankings over ``calculated_race_results``.

``num_races`` counts rows of the table, that is top-ten finishes (a team can
score several per race), and the score is ``calculated_points``. Each function
takes the entity column, so the same code ranks drivers and teams.

The season figures of an entity (``by_season``) can stand in for the table, as
every ranking starts from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.expressions import round_half_up
from paddock.operators.ranking import rank_by

DRIVER_ERAS = ((2011, 2020), (2001, 2010))
TEAM_ERAS = ((2011, 2020), (2001, 2010), (1950, 2000))


def by_season(df: DataFrame, entity: str) -> DataFrame:
    """Finishes and points per season and entity, from result rows or from season figures."""
    if "num_races" in df.columns:
        return df.select("race_year", entity, "num_races", "total_points")
    return df.groupBy("race_year", entity).agg(
        F.count(F.lit(1)).alias("num_races"), F.sum("calculated_points").cast("bigint").alias("total_points"))


def _figures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals of season figures, with the unrounded mean score."""
    totals = df.groupBy(*keys).agg(F.sum("num_races").alias("num_races"), F.sum("total_points").alias("total_points"))
    return totals.withColumn("mean_points", F.col("total_points") / F.col("num_races"))


def dominance(df: DataFrame, entity: str, min_races: int, measure: str) -> DataFrame:
    """Entities with at least ``min_races`` finishes, by their rounded mean score.

    ``measure`` names the output column: ``points_per_race`` (total divided by
    finishes) or ``avg_points`` (mean of the non-NULL scores).
    """
    figures = _figures(by_season(df, entity), [entity]).filter(F.col("num_races") >= min_races)
    value = F.col("total_points") / F.col("num_races") if measure == "points_per_race" else F.col("mean_points")
    out = figures.select(entity, "num_races", "total_points", round_half_up(value, 2).alias(measure))
    return out.orderBy(F.col(measure).desc())


def dominance_by_era(df: DataFrame, entity: str, min_races: int, measure: str,
                     eras: Sequence[tuple[int, int]]) -> DataFrame:
    """``dominance`` within each era (bounds inclusive), in one pass over the table.

    Each season is tagged with the eras containing it and exploded, so all
    eras are aggregated by one shuffle instead of one scan per era.
    """
    tags = F.array(*[
        F.when(F.col("race_year").between(lo, hi), F.struct(F.lit(lo).alias("era_start"), F.lit(hi).alias("era_end")))
        for lo, hi in eras
    ])
    tagged = by_season(df, entity).select(entity, "num_races", "total_points", F.inline(F.filter(tags, lambda t: t.isNotNull())))
    figures = _figures(tagged, ["era_start", "era_end", entity]).filter(F.col("num_races") >= min_races)
    value = F.col("total_points") / F.col("num_races") if measure == "points_per_race" else F.col("mean_points")
    out = figures.select(
        F.col("era_start").cast("int"), F.col("era_end").cast("int"), entity, "num_races", "total_points",
        round_half_up(value, 2).alias(measure))
    return out.orderBy(F.col("era_start").desc(), F.col(measure).desc())


def ranked(df: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """Entities with at least ``min_races`` finishes, ranked by the unrounded mean.

    The rank counts surviving entities with a strictly higher mean, so means
    equal only after rounding get different ranks. Only the aggregated names are
    ranked, one row for each.
    """
    figures = _figures(by_season(df, entity), [entity]).filter(F.col("num_races") >= min_races)
    ranked_df = rank_by(figures, rank_name, [F.col("mean_points").desc_nulls_last()])
    return ranked_df.select(entity, "num_races", "total_points",
                            round_half_up(F.col("mean_points"), 2).alias("avg_points"), rank_name)


def by_year(df: DataFrame, entity: str, min_races: int, top: int = 10) -> DataFrame:
    """Season figures for the entities ranked ``top`` or better of all time (ties may admit more).

    The results are aggregated by season and name once; the ranking and the
    output both start from there. The qualifying names are a semi join, which
    the planner turns into a broadcast when the ranked list is small; a NULL
    name never qualifies.
    """
    seasons = by_season(df, entity)
    ranks = ranked(seasons, entity, min_races, "all_time_rank")
    leaders = ranks.filter((F.col("all_time_rank") <= top) & F.col(entity).isNotNull()).select(entity)
    rows = seasons.join(leaders, [entity], "left_semi")
    figures = rows.withColumn("mean_points", F.col("total_points") / F.col("num_races"))
    out = figures.select(F.col("race_year").cast("int"), entity, "num_races", "total_points",
                         round_half_up(F.col("mean_points"), 2).alias("avg_points"))
    return out.orderBy("race_year", F.col("avg_points").desc())


def dominant_drivers(calculated: DataFrame) -> DataFrame:
    """Drivers with more than 50 top-ten finishes, by points per finish."""
    return dominance(calculated, "driver_name", 51, "points_per_race")


def dominant_drivers_era(calculated: DataFrame) -> DataFrame:
    """The same within 2011-2020 and 2001-2010."""
    return dominance_by_era(calculated, "driver_name", 51, "points_per_race", DRIVER_ERAS)


def dominant_teams(calculated: DataFrame) -> DataFrame:
    """Teams with at least 50 top-ten finishes, by average score."""
    return dominance(calculated, "team_name", 50, "avg_points")


def dominant_teams_era(calculated: DataFrame) -> DataFrame:
    """The same within 2011-2020, 2001-2010 and 1950-2000."""
    return dominance_by_era(calculated, "team_name", 50, "avg_points", TEAM_ERAS)


def ranked_drivers(calculated: DataFrame) -> DataFrame:
    """Drivers with at least 50 finishes ranked by unrounded mean score."""
    return ranked(calculated, "driver_name", 50, "driver_rank")


def ranked_teams(calculated: DataFrame) -> DataFrame:
    """Teams with at least 100 finishes ranked by unrounded mean, listed by total points."""
    return ranked(calculated, "team_name", 100, "team_rank").orderBy(F.col("total_points").desc())


def top_drivers_by_year(calculated: DataFrame) -> DataFrame:
    """Season figures for the all-time top-ten drivers."""
    return by_year(calculated, "driver_name", 50)


def top_teams_by_year(calculated: DataFrame) -> DataFrame:
    """Season figures for the all-time top-ten teams."""
    return by_year(calculated, "team_name", 100)


def season_driver_summary(race_results: DataFrame, first: int = 2010, last: int = 2020) -> DataFrame:
    """Per season and driver name: points, distinct race names and rank by points."""
    rows = race_results.filter(F.col("race_year").between(first, last))
    grouped = rows.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("num_races"),
    )
    return rank_by(grouped, "driver_rank", [F.col("total_points").desc_nulls_last()], partition=["race_year"])


def season_comparison(driver_standings: DataFrame, year_a: int, year_b: int, how: str = "full_outer") -> DataFrame:
    """Standings of two seasons side by side by driver name.

    The join kind is a parameter (inner, left, right, full_outer, and for the
    first season's columns only left_semi, left_anti); by default both sides
    are kept. Names match when equal and non-NULL; a name with two
    nationalities yields one row per pairing.
    """
    a = driver_standings.filter(F.col("race_year") == year_a).select(
        F.col("driver_name").alias("name_a"), F.col("total_points").alias(f"total_points_{year_a}"),
        F.col("rank").alias(f"rank_{year_a}"))
    b = driver_standings.filter(F.col("race_year") == year_b).select(
        F.col("driver_name").alias("name_b"), F.col("total_points").alias(f"total_points_{year_b}"),
        F.col("rank").alias(f"rank_{year_b}"))
    joined = a.join(b, F.col("name_a") == F.col("name_b"), how)
    if how in ("left_semi", "left_anti"):
        return joined.select(F.col("name_a").alias("driver_name"), f"total_points_{year_a}", f"rank_{year_a}")
    return joined.select(
        F.coalesce("name_a", "name_b").alias("driver_name"),
        f"total_points_{year_a}", f"rank_{year_a}", f"total_points_{year_b}", f"rank_{year_b}")
