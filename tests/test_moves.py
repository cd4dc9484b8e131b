"""Races that change season, dimensions that aren't sent again, and the history of scores, on rows made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs, reports
from paddock.sinks.files import list_names
from paddock.sources.feeds import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS
from tests.compare import rows_of

DAYS = ["2021-03-21", "2021-03-28", "2021-04-18"]
FEEDS = [CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS]


def write_feeds(spark, folder, calendars, results, dimension_days=DAYS):
    """Feeds of races 1, 2 and 150 with three drivers: ``calendars`` gives years by race, ``results`` (race, driver, position), by day."""
    rows_by_feed = {spec.name: [] for spec in FEEDS}
    for day in DAYS:
        for race, year in calendars.get(day, {}).items():
            rows_by_feed[RACES.name].append((race, year, race, 1, f"Race {race}", dt.date(year, 5, 1), "14:00:00", "u", day))
        if day in dimension_days:
            rows_by_feed[CIRCUITS.name].append((1, "home", "Home Ring", "Hometown", "Homeland", 1.0, 2.0, 10, "u", day))
            rows_by_feed[CONSTRUCTORS.name].append((1, "t", "Team", "Nat", "u", day))
            rows_by_feed[DRIVERS.name] += [(i, f"d{i}", i, "\\N", ("Driver", str(i)), dt.date(1990, 1, i), "Nat", "u", day) for i in (1, 2, 3)]
        for race, driver, position in results.get(day, []):
            rows_by_feed[RESULTS.name].append((race * 10 + driver, race, driver, 1, 1, 1, position, str(position), position, float(20 - position), 50, "\\N", None,
                                  None, None, "\\N", "\\N", 1, day))
    for spec in FEEDS:
        spark.createDataFrame(rows_by_feed[spec.name], spec.landing_schema).write.parquet(f"{folder}/{spec.name}.parquet")
    return str(folder)


YEARS = {1: 2000, 2: 2001, 150: 2003}
RUNS = {DAYS[0]: [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2), (150, 1, 3)], DAYS[1]: [(1, 1, 4), (1, 2, 1)], DAYS[2]: [(2, 3, 9)]}


def test_race_that_changes_season_keeps_one_row_for_each_driver(spark, tmp_path):
    moved = {**YEARS, 1: 2002}
    landing = write_feeds(spark, tmp_path, {DAYS[0]: YEARS, DAYS[1]: moved, DAYS[2]: moved}, RUNS)
    columns = [c for c in reports.RACE_RESULTS_COLUMNS if c != "created_date"]
    stored = jobs.race_results(spark, landing)
    assert rows_of(stored, columns) == rows_of(jobs.race_results_view(spark, landing), columns)
    assert Counter((r.race_id, r.race_year) for r in stored.collect()) == {(1, 2002): 2, (2, 2001): 3, (150, 2003): 1}
    assert rows_of(jobs.standings_incremental(spark, landing)) == rows_of(jobs.driver_standings(spark, landing))


def test_dimensions_that_are_not_sent_again_stay(spark, tmp_path):
    landing = write_feeds(spark, tmp_path, {DAYS[0]: YEARS}, RUNS, DAYS[:2])
    columns = [c for c in reports.RACE_RESULTS_COLUMNS if c != "created_date"]
    stored = rows_of(jobs.race_results(spark, landing), columns)
    assert stored == rows_of(jobs.race_results_view(spark, landing), columns) and len(stored) == 6
    scores = ["race_id", "driver_id", "race_year", "team_name", "driver_name", "position", "calculated_points"]
    assert rows_of(jobs.calculated_race_results(spark, landing), scores) == rows_of(jobs.calculated_view(spark, landing), scores)


def files_of(spark, wh, table):
    return {(p, f) for p in list_names(spark, wh.presentation(table)) if "=" in p for f in list_names(spark, f"{wh.presentation(table)}/{p}")}
