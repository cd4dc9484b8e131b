"""A small hand-built championship whose standings and rankings are worked out by hand.

Drivers 1-5 have distinct names; driver 99 does not exist. Race 1 is in 2020,
races 2 and 3 in 2021, each arriving in its own delivery. Names and results
are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest

from paddock.plans import analysis, jobs
from paddock.sources.feeds import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS

DATES = ["2021-03-21", "2021-03-28", "2021-04-18"]
# (resultId, raceId, driverId, constructorId, position, points)
RESULTS_ROWS = [
    (1, 1, 1, 1, 1, 25.0), (2, 1, 2, 2, 2, 18.0), (3, 1, 3, 2, 11, 0.0), (4, 1, 3, 2, 12, 0.0),
    (5, 1, 4, 1, None, 0.0), (6, 2, 1, 1, 1, 25.0), (7, 2, 2, 2, 2, 18.0), (8, 2, 3, 2, 10, 0.5),
    (9, 3, 1, 1, None, 0.0), (10, 3, 2, 1, 3, 7.0), (11, 3, 4, 2, 10, 0.5), (12, 3, 5, 2, 11, 0.0),
    (13, 3, 99, 1, 1, 12.5),
]
NAMES = {1: ("Ann", "Alpha"), 2: ("Ben", "Beta"), 3: ("Cal", "Gamma"), 4: ("Dee", "Delta"), 5: ("Eve", "Eps")}


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    circuits, races, constructors, drivers = [], [], [], []
    for d in DATES:
        circuits.append((1, "home", "Home Ring", "Hometown", "Homeland", 1.0, 2.0, 10, "u", d))
        for race_id, year in ((1, 2020), (2, 2021), (3, 2021)):
            races.append((race_id, year, race_id, 1, f"Race {race_id}", dt.date(year, 5, race_id), "14:00:00", "u", d))
        for cid in (1, 2):
            constructors.append((cid, f"team{cid}", f"Team {cid}", "Nat", "u", d))
        for did, (fore, sur) in NAMES.items():
            drivers.append((did, f"d{did}", did, "\\N", (fore, sur), dt.date(1990, 1, did), "Nat", "u", d))
    results = []
    for rid, race, drv, con, pos, pts in RESULTS_ROWS:
        results.append((rid, race, drv, con, drv, 1, pos, str(pos), pos or 20, pts, 50, "\\N", None, None, None,
                        "\\N", "\\N", 1, DATES[race - 1]))
    for spec, rows in ((CIRCUITS, circuits), (RACES, races), (CONSTRUCTORS, constructors), (DRIVERS, drivers),
                       (RESULTS, results)):
        spark.createDataFrame(rows, spec.landing_schema).write.parquet(os.path.join(root, f"{spec.name}.parquet"))
    return root


def test_row_counts(spark, landing):
    assert jobs.race_results(spark, landing).count() == 11
    assert jobs.calculated_race_results(spark, landing).count() == 7


def _by_name(rows, key):
    return {(r.race_year, r[key]): (r.total_points, r.wins, r.rank) for r in rows}


def test_driver_standings(spark, landing):
    got = _by_name(jobs.standings_incremental(spark, landing).collect(), "driver_name")
    assert got == {
        (2020, "Ann Alpha"): (25, 1, 1), (2020, "Ben Beta"): (18, 0, 2), (2020, "Cal Gamma"): (0, 0, 3),
        (2020, "Dee Delta"): (0, 0, 3), (2021, "Ann Alpha"): (25, 1, 1), (2021, "Ben Beta"): (25, 0, 2),
        (2021, "Cal Gamma"): (0.5, 0, 3), (2021, "Dee Delta"): (0.5, 0, 3), (2021, "Eve Eps"): (0, 0, 5),
    }
    assert got == _by_name(jobs.driver_standings(spark, landing).collect(), "driver_name")


def test_team_standings(spark, landing):
    got = _by_name(jobs.constructor_standings_incremental(spark, landing).collect(), "team")
    assert got == {(2020, "Team 1"): (25, 1, 1), (2020, "Team 2"): (18, 0, 2),
                   (2021, "Team 1"): (32, 1, 1), (2021, "Team 2"): (19, 0, 2)}


def test_ranked_drivers_with_one_finish(spark, landing):
    calc = jobs.calculated_race_results(spark, landing)
    got = {r.driver_name: (r.num_races, r.total_points, r.avg_points, r.driver_rank)
           for r in analysis.ranked(calc, "driver_name", 1, "driver_rank").collect()}
    assert got == {"Ann Alpha": (2, 20, 10.0, 1), "Ben Beta": (3, 26, 8.67, 2), "Cal Gamma": (1, 1, 1.0, 3),
                   "Dee Delta": (1, 1, 1.0, 3)}
