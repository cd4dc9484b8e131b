"""Relational helpers: comparing seasons and picking the first rows."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators.ranking import top_k
from paddock.plans import analysis, jobs


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_season_comparison_join_kinds(spark, landing):
    standings = jobs.driver_standings(spark, landing)
    full = analysis.season_comparison(standings, 2016, 2019)
    inner = analysis.season_comparison(standings, 2016, 2019, "inner")
    semi = analysis.season_comparison(standings, 2016, 2019, "left_semi")
    anti = analysis.season_comparison(standings, 2016, 2019, "left_anti")
    left = analysis.season_comparison(standings, 2016, 2019, "left")
    assert semi.count() + anti.count() == standings.filter(F.col("race_year") == 2016).count()
    assert inner.count() <= left.count() <= full.count()


def test_top_k_is_deterministic(spark, landing):
    df = jobs.rows_per_race(spark, landing)
    first = [r.race_id for r in top_k(df, 5, [F.col("result_rows").desc()], ["race_id"]).collect()]
    second = [r.race_id for r in top_k(df.repartition(7), 5, [F.col("result_rows").desc()], ["race_id"]).collect()]
    assert first == second and len(first) == 5
