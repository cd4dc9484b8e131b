import pytest

from paddock.plans import analysis_sql as sql
from paddock.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    ("dominant_drivers", sql.DOMINANT_DRIVERS_SQL),
    ("dominant_drivers_era", sql.DOMINANT_DRIVERS_ERA_SQL),
    ("dominant_teams", sql.DOMINANT_TEAMS_SQL),
    ("dominant_teams_era", sql.DOMINANT_TEAMS_ERA_SQL),
    ("ranked_drivers", sql.RANKED_DRIVERS_SQL),
    ("ranked_teams", sql.RANKED_TEAMS_SQL),
    ("top_drivers_by_year", sql.TOP_DRIVERS_BY_YEAR_SQL),
    ("top_teams_by_year", sql.TOP_TEAMS_BY_YEAR_SQL),
    ("driver_standings", sql.DRIVER_STANDINGS_SQL),
    ("constructor_standings", sql.CONSTRUCTOR_STANDINGS_SQL),
    ("season_driver_summary", sql.SEASON_DRIVER_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, scale, name, expected):
    landing = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, landing), duck(landing), expected)


def test_calculated_state_matches_sql(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    df = jobs.calculated_view(spark, landing)
    cols = ["race_year", "team_name", "nationality", "driver_id", "driver_name", "race_id", "position", "points",
            "calculated_points"]
    assert_same(df, duck(landing), sql.CALCULATED_RACE_RESULTS_SQL, cols)
