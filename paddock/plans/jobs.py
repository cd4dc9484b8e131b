"""Runnable jobs: each takes a Spark session and the landing folder of the feeds.

The landing folder holds one Parquet dataset per feed with a ``file_date``
column naming the delivery. Read-only reports compute the state the
incremental loads would reach (see ``replay``) and never write; the loading
jobs write real tables under the session's checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import utc_now
from paddock.plans import (
    analysis,
    audits,
    championship,
    driver_list,
    driver_master,
    feed_checks,
    finish_model,
    networks,
    race_reports,
    race_trace,
    racing,
    ratings,
    refresh,
    reports,
    score_log,
    venues,
    warehouse,
)
from paddock.plans.ingestion import (
    FrameSource,
    LandingSource,
    Warehouse,
    delivery_dates,
    ingest_deliveries,
    ingest_delivery,
    range_width,
    read_processed,
    report_frame,
)
from paddock.plans.ingestion import DEFAULT_SOURCE
from paddock.operators import history as history_ops
from paddock.operators.changes import delete_where, update_where
from paddock.plans.replay import (
    affected_seasons_state,
    calculated_state,
    dimension_state,
    fact_state,
    prepare_batch,
    race_results_state,
    with_audit,
)
from paddock.sinks.buckets import BucketedTable
from paddock.sinks.tables import append, read_back, replace_groups, staged_rewrite, write_path
from paddock.sources.readers import read_landing, read_table, task_count
from paddock import streaming
from paddock.session import run_folder
from paddock.sources.feeds import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    FEEDS,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    PARTITION_COLUMN,
    FeedSpec,
    race_range,
)


# Cross-era analyses over calculated_race_results ------------------------------------------------------------------

def dominant_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers with more than 50 top-ten finishes, by points per finish."""
    return analysis.dominant_drivers(calculated_state(spark, landing))


def dominant_drivers_era(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers with more than 50 top-ten finishes within 2011-2020 and 2001-2010."""
    return analysis.dominant_drivers_era(calculated_state(spark, landing))


def dominant_teams(spark: SparkSession, landing: str) -> DataFrame:
    """Teams with at least 50 top-ten finishes, by average score."""
    return analysis.dominant_teams(calculated_state(spark, landing))


def dominant_teams_era(spark: SparkSession, landing: str) -> DataFrame:
    """Teams with at least 50 top-ten finishes within each of three eras."""
    return analysis.dominant_teams_era(calculated_state(spark, landing))


def ranked_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes ranked by unrounded mean score."""
    return analysis.ranked_drivers(calculated_state(spark, landing))


def ranked_teams(spark: SparkSession, landing: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes ranked by unrounded mean score."""
    return analysis.ranked_teams(calculated_state(spark, landing))


def top_drivers_by_year(spark: SparkSession, landing: str) -> DataFrame:
    """Season figures of the all-time top-ten drivers."""
    return analysis.top_drivers_by_year(calculated_state(spark, landing))


def top_teams_by_year(spark: SparkSession, landing: str) -> DataFrame:
    """Season figures of the all-time top-ten teams."""
    return analysis.top_teams_by_year(calculated_state(spark, landing))


# Standings over race_results ------------------------------------------------------------------------------------

def _written_standings(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Compute a standings table from race_results and write it partitioned by season."""
    build = reports.driver_standings if table == "driver_standings" else reports.constructor_standings
    wh = _warehouse(spark, table)
    write_path(build(race_results_state(spark, landing)), wh.presentation(table), ["race_year"])
    return refresh.read_standings(spark, wh, table)


def driver_standings(spark: SparkSession, landing: str) -> DataFrame:
    """Season standings of drivers by name and nationality, written partitioned by season."""
    return _written_standings(spark, landing, "driver_standings")


def constructor_standings(spark: SparkSession, landing: str) -> DataFrame:
    """Season standings of teams, written partitioned by season."""
    return _written_standings(spark, landing, "constructor_standings")


def season_driver_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per season 2010-2020 and driver name: points, distinct race names, rank."""
    return analysis.season_driver_summary(race_results_state(spark, landing))


def season_driver_comparison(spark: SparkSession, landing: str) -> DataFrame:
    """Driver standings of 2016 and 2019 side by side."""
    return analysis.season_comparison(reports.driver_standings(race_results_state(spark, landing)), 2016, 2019)


def race_results_view(spark: SparkSession, landing: str) -> DataFrame:
    """``race_results`` as the incremental refreshes leave it, without writing."""
    return race_results_state(spark, landing).select(*reports.RACE_RESULTS_COLUMNS)


def calculated_view(spark: SparkSession, landing: str) -> DataFrame:
    """``calculated_race_results`` as the incremental merges leave it, without writing."""
    return calculated_state(spark, landing)


# Loading jobs: write real tables under the checkpoint folder --------------------------------------------------

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(run_folder(spark, label))


def _ingest_one(spark: SparkSession, landing: str, spec: FeedSpec) -> DataFrame:
    wh = _warehouse(spark, f"ingest-{spec.name}")
    ingest_deliveries(spark, wh, LandingSource(landing), feeds=[spec])
    return read_processed(spark, wh, spec)


def ingest_circuits(spark: SparkSession, landing: str) -> DataFrame:
    """Load each circuits delivery in turn, replacing the processed table."""
    return _ingest_one(spark, landing, CIRCUITS)


def ingest_races(spark: SparkSession, landing: str) -> DataFrame:
    """Load each races delivery in turn, building the start timestamp."""
    return _ingest_one(spark, landing, RACES)


def ingest_constructors(spark: SparkSession, landing: str) -> DataFrame:
    """Load each constructors delivery in turn, replacing the processed table."""
    return _ingest_one(spark, landing, CONSTRUCTORS)


def ingest_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """Load each drivers delivery in turn, flattening the nested name."""
    return _ingest_one(spark, landing, DRIVERS)


def ingest_results(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert each results delivery (one row per race and driver per batch)."""
    return _ingest_one(spark, landing, RESULTS)


def ingest_pit_stops(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert each pit stop delivery by race, driver and stop."""
    return _ingest_one(spark, landing, PIT_STOPS)


def ingest_lap_times(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert each lap time delivery by race, driver and lap."""
    return _ingest_one(spark, landing, LAP_TIMES)


def ingest_qualifying(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert each qualifying delivery by qualify id and race."""
    return _ingest_one(spark, landing, QUALIFYING)


def ingest_all(spark: SparkSession, landing: str) -> DataFrame:
    """Load all eight feeds of every delivery; per feed and delivery, rows read and rows stored."""
    wh = _warehouse(spark, "ingest-all")
    source = LandingSource(landing)
    report = ingest_deliveries(spark, wh, source)
    return report_frame(spark, report)


class _Stop(RuntimeError):
    pass


def ingest_restart(spark: SparkSession, landing: str) -> DataFrame:
    """Stop the loads once partway through, restart, and report as ``ingest_all`` does.

    The stop comes right after the results load of the second delivery; the
    restart takes up that delivery again (its finished feeds are in the
    journal and stay as they are) and runs on to the end.
    """
    wh = _warehouse(spark, "ingest-restart")
    source = LandingSource(landing)
    dates = delivery_dates(spark, source)
    stop_at = (RESULTS.name, dates[min(1, len(dates) - 1)])
    stopped = []

    def stop_once(spec: FeedSpec, file_date: str) -> None:
        if not stopped and (spec.name, file_date) == stop_at:
            stopped.append(True)
            raise _Stop(f"stopped after {spec.name} of {file_date}")

    report: list[tuple] = []
    try:
        ingest_deliveries(spark, wh, source, dates, after_feed=stop_once, report=report)
    except _Stop:
        ingest_deliveries(spark, wh, source, [d for d in dates if d >= stop_at[1]], report=report)
    return report_frame(spark, report)


def _reporting_feeds() -> list[FeedSpec]:
    return [CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS]


def race_results(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest each delivery, then upsert its joined results into ``race_results``."""
    wh = _warehouse(spark, "race-results")
    source = LandingSource(landing)
    for file_date in delivery_dates(spark, source, _reporting_feeds()):
        now = utc_now()
        ingest_delivery(spark, wh, source, file_date, now=now, feeds=_reporting_feeds(), counts=False)
        refresh.refresh_race_results(spark, wh, file_date, now)
    return refresh.read_race_results(spark, wh)


def _standings_incremental(spark: SparkSession, landing: str, table: str) -> DataFrame:
    wh = _warehouse(spark, table)
    source = LandingSource(landing)
    for file_date in delivery_dates(spark, source, _reporting_feeds()):
        now = utc_now()
        ingest_delivery(spark, wh, source, file_date, now=now, feeds=_reporting_feeds(), counts=False)
        seasons = refresh.refresh_race_results(spark, wh, file_date, now)
        refresh.refresh_standings(spark, wh, table, seasons)
    return refresh.read_standings(spark, wh, table)


def standings_incremental(spark: SparkSession, landing: str) -> DataFrame:
    """Driver standings kept current by recomputing only the seasons each delivery touches."""
    return _standings_incremental(spark, landing, "driver_standings")


def constructor_standings_incremental(spark: SparkSession, landing: str) -> DataFrame:
    """Team standings kept current by recomputing only the seasons each delivery touches."""
    return _standings_incremental(spark, landing, "constructor_standings")


def _calculated_run(spark: SparkSession, landing: str, feeds: tuple[FeedSpec, ...] = (CONSTRUCTORS, DRIVERS, RACES, RESULTS),
                    after: Callable[[Warehouse, str, int], None] | None = None, log: bool = False) -> Warehouse:
    """Ingest each delivery and merge its scores; ``after`` is told the delivery and its number of scored rows.

    With ``log``, the history of the scores and the rankings after each delivery are kept too.
    """
    wh = _warehouse(spark, "calculated")
    source = LandingSource(landing)
    for file_date in delivery_dates(spark, source, feeds):
        now = utc_now()
        ingest_delivery(spark, wh, source, file_date, now=now, feeds=feeds, counts=False)
        source_rows = refresh.refresh_calculated(spark, wh, file_date, now, log)
        if after is not None:
            after(wh, file_date, source_rows)
    return wh


def calculated_race_results(spark: SparkSession, landing: str) -> DataFrame:
    """Top-ten finishes scored ``11 - position``, merged per delivery into one table."""
    return refresh.read_calculated(spark, _calculated_run(spark, landing))


def calculated_reconcile(spark: SparkSession, landing: str) -> DataFrame:
    """Per delivery: scored source rows beside the table's row count after the merge."""
    log = []
    _calculated_run(spark, landing, after=lambda wh, day, rows: log.append((day, rows, refresh.read_calculated(spark, wh).count())))
    return spark.createDataFrame(log, "file_date STRING, source_rows BIGINT, table_rows BIGINT")


def score_history(spark: SparkSession, landing: str) -> DataFrame:
    """Every state of the calculated scores, so that the table can be read as it stood after any delivery."""
    wh = _calculated_run(spark, landing, log=True)
    return score_log.score_history(spark, wh, refresh.read_calculated(spark, wh))


def ranking_moves(spark: SparkSession, landing: str) -> DataFrame:
    """The all-time rankings of drivers and teams after each delivery, and who moved."""
    return score_log.ranking_moves(spark, _calculated_run(spark, landing, log=True))


def full_rebuild_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild the reporting layer in one pass and list where scores differ from those kept delivery by delivery."""
    wh = _calculated_run(spark, landing, tuple(_reporting_feeds()))
    kept = f"{wh.root}/kept/calculated_race_results"
    write_path(refresh.read_calculated(spark, wh), kept)
    refresh.rebuild_reports(spark, wh, utc_now())
    return refresh.rebuild_drift(read_back(spark, kept), refresh.read_calculated(spark, wh))


def refresh_delivery(spark: SparkSession, landing: str) -> DataFrame:
    """Run every delivery end to end: ingestion, then all reporting tables; report table sizes."""
    wh = _warehouse(spark, "refresh")
    source = LandingSource(landing)
    sizes = []
    for file_date in delivery_dates(spark, source):
        now = utc_now()
        report = ingest_delivery(spark, wh, source, file_date, now=now)
        sizes.extend((feed, file_date, table_rows) for feed, _, _, table_rows in report)
        refresh.refresh_reports(spark, wh, file_date, now)
        sizes.append(("race_results", file_date, refresh.read_race_results(spark, wh).count()))
        sizes.append(("calculated_race_results", file_date, refresh.read_calculated(spark, wh).count()))
        for table in ("driver_standings", "constructor_standings"):
            sizes.append((table, file_date, refresh.read_standings(spark, wh, table).count()))
    return spark.createDataFrame(sizes, "table_name STRING, file_date STRING, table_rows BIGINT")


def reload_corrected(spark: SparkSession, landing: str, file_date: str, corrected: DataFrame) -> DataFrame:
    """Load all deliveries, then one of them again from a corrected results file, and return ``race_results``.

    Corrected rows replace stored ones of the same result and race; the reports follow.
    """
    wh = _warehouse(spark, "redelivery")
    warehouse.load_new(spark, LandingSource(landing), wh.root)
    now = utc_now()
    ingest_delivery(spark, wh, FrameSource({RESULTS.name: corrected}), file_date, now=now, feeds=[RESULTS], counts=False)
    refresh.refresh_reports(spark, wh, file_date, now)
    return refresh.read_race_results(spark, wh)


def reload_calendar(spark: SparkSession, landing: str, file_date: str, calendar: DataFrame) -> DataFrame:
    """Load all deliveries, then a corrected calendar alone, and return ``driver_standings``.

    Races that the calendar puts into another season take their results along in every reporting table.
    """
    wh = _warehouse(spark, "calendar")
    source = LandingSource(landing)
    for day in delivery_dates(spark, source, _reporting_feeds()):
        now = utc_now()
        ingest_delivery(spark, wh, source, day, now=now, feeds=_reporting_feeds(), counts=False)
        refresh.refresh_reports(spark, wh, day, now)
    ingest_delivery(spark, wh, FrameSource({RACES.name: calendar}), file_date, feeds=[RACES], counts=False)
    refresh.correct_seasons(spark, wh, f"calendar-{file_date}")
    return refresh.read_standings(spark, wh, "driver_standings")


def delivery_withdrawal(spark: SparkSession, landing: str, file_date: str = "2021-03-28") -> DataFrame:
    """Withdraw a bad delivery, reload without it and tell what that changes in every stored table."""
    return warehouse.withdrawal_changes(spark, LandingSource(landing), run_folder(spark, "withdrawal"), file_date)


def delivery_changes(spark: SparkSession, landing: str) -> DataFrame:
    """What each delivery added, changed, removed and left alone in every stored table."""
    return warehouse.delivery_changes(spark, LandingSource(landing), run_folder(spark, "changes"))


# Processed tables as the loads leave them, for read-only reports ------------------------------------------------

def _processed(spark: SparkSession, landing: str, spec: FeedSpec) -> DataFrame:
    if spec.kind == "dimension":
        return dimension_state(spark, landing, spec, DEFAULT_SOURCE)
    return fact_state(spark, landing, spec, DEFAULT_SOURCE)


def _laps(spark: SparkSession, landing: str, columns: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Processed lap times with only the columns a report needs."""
    return fact_state(spark, landing, LAP_TIMES, columns=columns, cluster_by=cluster_by)


def lap_time_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Per race and driver: laps recorded, best, mean and total lap time.

    The lap picks and the statistics share one shuffle on (race, driver), a
    key no bigger than one driver's laps in one race.
    """
    return racing.lap_time_stats(_laps(spark, landing, ["milliseconds"], ["race_id", "driver_id"]))


def fastest_lap_per_race(spark: SparkSession, landing: str) -> DataFrame:
    """The fastest lap of each race and every driver who set it."""
    return racing.fastest_lap_per_race(_laps(spark, landing, ["milliseconds"]))


def circuit_lap_records(spark: SparkSession, landing: str) -> DataFrame:
    """The lap record of each circuit, who set it and when."""
    return racing.circuit_lap_records(_laps(spark, landing, ["milliseconds"]), _processed(spark, landing, RACES))


def laps_led(spark: SparkSession, landing: str) -> DataFrame:
    """Laps led per driver and season."""
    return racing.laps_led(_laps(spark, landing, ["position"]), _processed(spark, landing, RACES))


def pit_stop_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per race and driver: stops, total and longest stop time."""
    return racing.pit_stop_summary(fact_state(spark, landing, PIT_STOPS, columns=["duration", "milliseconds"]))


def pit_stop_team_ranking(spark: SparkSession, landing: str) -> DataFrame:
    """Teams ranked within each season by median pit stop time."""
    return racing.pit_stop_team_ranking(fact_state(spark, landing, PIT_STOPS, columns=["milliseconds"]),
                                        *_results_and_races(spark, landing, "result_id", "constructor_id"))


def qualifying_best_times(spark: SparkSession, landing: str) -> DataFrame:
    """Best qualifying lap of each entrant from the three session texts."""
    return racing.qualifying_best_times(_processed(spark, landing, QUALIFYING))


def _results(spark: SparkSession, landing: str, *columns: str) -> DataFrame:
    """Processed results with their race and driver and only the other columns a report needs."""
    return fact_state(spark, landing, RESULTS, columns=["driver_id", *columns])


def _results_and_races(spark: SparkSession, landing: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    return _results(spark, landing, *columns), _processed(spark, landing, RACES)


def driver_career_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Career totals per driver."""
    return racing.driver_career_summary(*_results_and_races(spark, landing, "position", "points"))


def constructor_reliability(spark: SparkSession, landing: str) -> DataFrame:
    """Per season and team: entries, finishes and the share that did not finish."""
    return racing.constructor_reliability(*_results_and_races(spark, landing, "constructor_id", "position"))


def grid_vs_finish(spark: SparkSession, landing: str) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    return racing.grid_vs_finish(*_results_and_races(spark, landing, "grid", "position"))


def pole_conversion(spark: SparkSession, landing: str) -> DataFrame:
    """Per season, races won from the first grid slot."""
    return racing.pole_conversion(*_results_and_races(spark, landing, "grid", "position"))


def teammate_head_to_head(spark: SparkSession, landing: str) -> DataFrame:
    """Per season and team, head-to-head finishes of each pair of team-mates."""
    return racing.teammate_head_to_head(*_results_and_races(spark, landing, "constructor_id", "position"))


def championship_progression(spark: SparkSession, landing: str) -> DataFrame:
    """Running points of each driver through each season."""
    return racing.championship_progression(*_results_and_races(spark, landing, "points"))


def race_winning_margins(spark: SparkSession, landing: str) -> DataFrame:
    """Per race, the winner and the gap to second place."""
    return racing.race_winning_margins(*_results_and_races(spark, landing, "result_id", "position", "milliseconds"))


def constructor_points_share(spark: SparkSession, landing: str) -> DataFrame:
    """Per season, each team's share of all points scored."""
    return race_reports.constructor_points_share(*_results_and_races(spark, landing, "constructor_id", "points"))


def _latest(df: DataFrame) -> DataFrame:
    """The rows of a feed's last delivery."""
    return df.filter(F.col("file_date") == df.select(F.max("file_date")).scalar())


def dnf_reasons(spark: SparkSession, landing: str) -> DataFrame:
    """Per season, retirements by cause."""
    results, races = _results_and_races(spark, landing, "file_date", "position")
    statuses = read_landing(spark, RESULTS, landing).select(
        F.col("resultId").alias("result_id"), "file_date", F.col("statusId").alias("status_id")).distinct()
    causes = _latest(read_table(spark, landing, "status")).select(F.col("statusId").alias("status_id"), "status")
    return race_reports.retirement_causes(results, races, statuses, causes)


def driver_first_win(spark: SparkSession, landing: str) -> DataFrame:
    """Per driver, the race, season and age of the first win."""
    results, races = _results_and_races(spark, landing, "position")
    days = _latest(read_landing(spark, RACES, landing)).select(F.col("raceId").alias("race_id"), F.col("date").alias("race_day"))
    return race_reports.driver_first_win(results, races, days, _processed(spark, landing, DRIVERS))


def pit_lane_time_loss(spark: SparkSession, landing: str) -> DataFrame:
    """Per race and team, time lost in the pit lane against the race's median stop."""
    return race_reports.pit_lane_time_loss(fact_state(spark, landing, PIT_STOPS, columns=["milliseconds"]),
                                           *_results_and_races(spark, landing, "constructor_id"))


def qualifying_vs_race_pace(spark: SparkSession, landing: str) -> DataFrame:
    """Per race and driver, one-lap speed in qualifying beside the best race lap."""
    return race_reports.qualifying_vs_race_pace(qualifying_best_times(spark, landing), _laps(spark, landing, ["milliseconds"]))


def race_summary(spark: SparkSession, landing: str) -> DataFrame:
    """One line per race: winner, pole, fastest lap, finishers, lead changes and pit stops."""
    return race_reports.race_summary(*_results_and_races(spark, landing, "position", "grid"), _processed(spark, landing, CIRCUITS),
                                     _laps(spark, landing, ["position", "milliseconds"]), fact_state(spark, landing, PIT_STOPS, columns=[]))


def stint_pace(spark: SparkSession, landing: str) -> DataFrame:
    """Pace of every driver between pit stops, and how fast it fades.

    The stops are dealt like the laps, so that joining them never shuffles the laps again into fewer, larger tasks.
    """
    stops = fact_state(spark, landing, PIT_STOPS, columns=["lap"]).repartition(task_count(spark, LAP_TIMES, landing), "race_id", "driver_id")
    return race_reports.stint_pace(_laps(spark, landing, ["milliseconds"], ["race_id", "driver_id"]), stops)


def standings_identity_faults(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers whose season standings mix or split them, because standings go by name and nationality."""
    return race_reports.standings_identity_faults(race_results_state(spark, landing))


def race_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """Every race lap by lap: time since the start, and the gaps to the leader and the car ahead."""
    return race_trace.race_gaps(_laps(spark, landing, ["milliseconds", "time"], ["race_id", "driver_id"]))


def overtakes(spark: SparkSession, landing: str) -> DataFrame:
    """Rivals overtaken and places lost on the track, without changes that pit stops caused."""
    return race_trace.overtakes(_laps(spark, landing, ["position"], ["race_id", "driver_id"]), fact_state(spark, landing, PIT_STOPS, columns=["lap"]),
                                task_count(spark, LAP_TIMES, landing))


def title_decider(spark: SparkSession, landing: str) -> DataFrame:
    """Per finished season, the race at which the champion could no longer be caught."""
    return championship.title_decider(*_results_and_races(spark, landing, "position", "points"))


def title_chances(spark: SparkSession, landing: str) -> DataFrame:
    """Each driver's chance of winning the running season."""
    return championship.title_chances(*_results_and_races(spark, landing, "position", "points"))


def driver_car_strength(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers rated by what they add to their cars."""
    return ratings.driver_car_strength(spark, *_results_and_races(spark, landing, "constructor_id", "position"))


def _venues(spark: SparkSession, landing: str) -> tuple[DataFrame, DataFrame]:
    return _processed(spark, landing, CIRCUITS), _processed(spark, landing, RACES)


def season_race_circuits(spark: SparkSession, landing: str) -> DataFrame:
    """2019 races paired with their circuit (circuits below 70), inner join."""
    return venues.venue_join(*_venues(spark, landing), "inner")


def circuits_left_races(spark: SparkSession, landing: str) -> DataFrame:
    """Every circuit below 70 with its 2019 races, keeping circuits without any."""
    return venues.venue_join(*_venues(spark, landing), "left")


def races_right_circuits(spark: SparkSession, landing: str) -> DataFrame:
    """Every 2019 race with its circuit when numbered below 70, else blanks."""
    return venues.venue_join(*_venues(spark, landing), "right")


def circuit_race_full(spark: SparkSession, landing: str) -> DataFrame:
    """Circuits below 70 and 2019 races matched, unmatched sides kept."""
    return venues.venue_join(*_venues(spark, landing), "full_outer")


def circuits_with_races(spark: SparkSession, landing: str) -> DataFrame:
    """Circuits below 70 that held a 2019 race."""
    return venues.circuits_with_races(*_venues(spark, landing))


def circuits_without_races(spark: SparkSession, landing: str) -> DataFrame:
    """Circuits below 70 that held no 2019 race."""
    return venues.circuits_without_races(*_venues(spark, landing))


def circuit_race_pairs(spark: SparkSession, landing: str) -> DataFrame:
    """Every pairing of a circuit below 70 with a 2019 race."""
    return venues.circuit_race_pairs(*_venues(spark, landing))


def nationality_driver_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Nationalities with more than 100 drivers."""
    return driver_list.nationality_driver_counts(_processed(spark, landing, DRIVERS))


def youngest_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers born on the latest date of birth."""
    return driver_list.youngest_drivers(_processed(spark, landing, DRIVERS))


def driver_age_rank(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers ranked youngest to oldest within each nationality."""
    return driver_list.driver_age_rank(_processed(spark, landing, DRIVERS))


def driver_name_parts(spark: SparkSession, landing: str) -> DataFrame:
    """Name pieces, a combined ref-code and birth date forms."""
    return driver_list.driver_name_parts(_processed(spark, landing, DRIVERS))


# Audits ------------------------------------------------------------------------------------------------------------

VALIDATION_SCHEMA = "feed STRING, file_date STRING, column_name STRING, bad_rows BIGINT, total_rows BIGINT"


def feed_validation(spark: SparkSession, landing: str) -> DataFrame:
    """Per feed, delivery and declared non-null field: breaking rows beside all rows.

    Each delivery is validated just before it is loaded (one aggregation per
    feed batch), and the load keeps the failing rows.
    """
    found: list[tuple] = []

    def validate(spec: FeedSpec, file_date: str, batch: DataFrame) -> None:
        if spec.required:
            counts = audits.feed_validation([(spec, batch)])
            found.extend(tuple(r) for r in counts.collect())

    wh = _warehouse(spark, "validated-ingest")
    source = LandingSource(landing)
    ingest_deliveries(spark, wh, source, before_feed=validate, counts=False)
    return spark.createDataFrame(found, VALIDATION_SCHEMA)


def text_column_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Extremes, lengths, stray blanks and spelling variants of every text column of the raw feeds."""
    return feed_checks.text_column_profile(spark, landing, FEEDS)


def feed_profile(spark: SparkSession, landing: str, file_date: str | None = None) -> DataFrame:
    """Statistics of every numeric column of one results delivery (the cutover by default)."""
    feed = read_landing(spark, RESULTS, landing)
    day = file_date or read_landing(spark, RESULTS, landing).select(F.min("file_date")).scalar()
    return audits.feed_profile(feed, day)


def duplicate_result_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Races where a driver holds more than one processed result row."""
    return audits.duplicate_result_keys(_results(spark, landing, "result_id", "file_date"))


def rows_per_race(spark: SparkSession, landing: str) -> DataFrame:
    """Processed result rows and drivers per race, highest first."""
    return audits.rows_per_race(_results(spark, landing))


def orphan_results(spark: SparkSession, landing: str) -> DataFrame:
    """Processed results whose race, driver or team is unknown."""
    return audits.orphan_results(*_results_and_races(spark, landing, "result_id", "constructor_id"),
                                 _processed(spark, landing, DRIVERS), _processed(spark, landing, CONSTRUCTORS))


def result_corrections(spark: SparkSession, landing: str) -> DataFrame:
    """Results re-sent later with a changed position or points."""
    return audits.result_corrections(read_landing(spark, RESULTS, landing))


def late_results(spark: SparkSession, landing: str) -> DataFrame:
    """Result rows delivered after the delivery due to carry their race."""
    dates = delivery_dates(spark, LandingSource(landing), [RACES, RESULTS])
    return audits.late_results(read_landing(spark, RESULTS, landing), _processed(spark, landing, RACES), dates)


# Driver master from its change files --------------------------------------------------------------------------------

def _updates(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "driver_updates")


def driver_updates_merge(spark: SparkSession, landing: str) -> DataFrame:
    """Apply the change files in order and return the current driver master.

    Version k of the stored master is the upsert of the k-th file's winning
    upserts into version k-1, minus its winning deletes. Only the key buckets
    that a file touches are written again.
    """
    updates = _updates(spark, landing)
    master = BucketedTable(spark, _warehouse(spark, "driver-master").presentation("drivers_master"), driver_master.MASTER_SCHEMA, "driver_id")
    file_winners = driver_master.winners(updates).cache()
    for version in range(1, driver_master.last_version(spark, updates) + 1):
        driver_master.store_file(master, file_winners.filter(F.col("version") == version), version)
    file_winners.unpersist()
    return master.read()


def driver_updates_partial_merge(spark: SparkSession, landing: str) -> DataFrame:
    """The master with created and updated dates stamped by the change files."""
    return driver_master.partial_merge_state(_updates(spark, landing))


def driver_insert_missing(spark: SparkSession, landing: str) -> DataFrame:
    """Drivers as first inserted; later changes and deletes are ignored."""
    return driver_master.insert_missing_state(_updates(spark, landing))


LOG_SCHEMA = ("driver_id BIGINT, forename STRING, surname STRING, dob DATE, version INT, __present BOOLEAN, "
              "__kind STRING")
LOADS_SCHEMA = "version INT, change_date DATE, committed_at TIMESTAMP, operation STRING"


def driver_history(spark: SparkSession, landing: str) -> DataFrame:
    """Every version of the driver master as rows with validity intervals.

    The state changes of the change files not yet recorded are appended to an
    append-only log (one folder per version) and the loads table gets one row
    dating each version; a backlog of files is recorded in one append of each.
    The validity intervals are read off the log: the next change of the same
    driver closes a state.
    """
    updates = _updates(spark, landing)
    wh = _warehouse(spark, "driver-history")
    log, loads = wh.presentation("driver_history_log"), wh.presentation("driver_history_loads")
    recorded = read_back(spark, loads, LOADS_SCHEMA).select("version")
    pending = driver_master.versions(updates).join(recorded, ["version"], "left_anti")
    events = history_ops.change_events(driver_master.winners(updates), "driver_id", driver_master.VALUES).select(
        "driver_id", *driver_master.VALUES, "version", history_ops.PRESENT, "__kind")
    append(events.join(pending.select("version"), ["version"], "left_semi"), log, ["version"])
    append(pending.select("version", "change_date", "committed_at", F.lit("MERGE").alias("operation")), loads)
    return history_ops.spans(read_back(spark, log, LOG_SCHEMA), "driver_id", driver_master.VALUES)


def driver_history_versions(spark: SparkSession, landing: str) -> DataFrame:
    """Per version: date and drivers inserted, updated and deleted."""
    return driver_master.history_versions(_updates(spark, landing))


def drivers_as_of_version(spark: SparkSession, landing: str, version: int = 3) -> DataFrame:
    """The driver master right after a version (3 by default)."""
    return driver_master.as_of_version(spark, _updates(spark, landing), version)


def drivers_as_of_time(spark: SparkSession, landing: str, instant: datetime | None = None) -> DataFrame:
    """The driver master as of an instant (2021-03-10 12:00 UTC by default)."""
    moment = instant or datetime(2021, 3, 10, 12, 0, 0, tzinfo=timezone.utc)
    return driver_master.as_of_time(_updates(spark, landing), moment)


def drivers_restore_missing(spark: SparkSession, landing: str, version: int = 3) -> DataFrame:
    """Re-insert drivers present at a version but missing now; others unchanged.

    The restored state is written as a new version of the master.
    """
    updates = _updates(spark, landing)
    state = driver_master.restore_missing(updates, version)
    wh = _warehouse(spark, "driver-restore")
    target = wh.presentation("drivers_master_history")
    latest = driver_master.last_version(spark, updates)
    history = driver_master.master_history(updates)
    restored = history_ops.record_version(history, state.drop("restored"), latest + 1)
    write_path(restored, target)
    as_of = history_ops.as_of_version(read_back(spark, target), latest + 1).select("driver_id", *driver_master.VALUES)
    flags = state.select("driver_id", "restored")
    return as_of.join(flags, ["driver_id"])


def driver_history_expire(spark: SparkSession, landing: str) -> DataFrame:
    """History rows kept after purging those superseded before the retention cutoff."""
    return driver_master.expire_history(_updates(spark, landing))


def driver_update_log(spark: SparkSession, landing: str) -> DataFrame:
    """Append each change file to an append-only log tagged with its version."""
    updates = _updates(spark, landing)
    vs = driver_master.versions(updates).select("change_date", "version").collect()
    wh = _warehouse(spark, "driver-log")
    log = wh.presentation("driver_update_log")
    rows = updates.select(F.col("driverId").alias("driver_id"), "change_type", "change_date", "updated_at")
    for entry in sorted(vs, key=lambda r: r.version):
        part = rows.filter(F.col("change_date") == F.lit(entry.change_date)).withColumn(
            "version", F.lit(entry.version).cast("int"))
        append(part, log)
    return read_back(spark, log, "driver_id BIGINT, change_type STRING, change_date DATE, updated_at TIMESTAMP, "
                                 "version INT")


# Per-delivery seasons and alternative results loads ----------------------------------------------------------------

def affected_seasons(spark: SparkSession, landing: str) -> DataFrame:
    """Per delivery: the seasons it touches and their race_results row counts right after it."""
    return affected_seasons_state(spark, landing)


RELOAD_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date"]


def results_partition_reload(spark: SparkSession, landing: str) -> DataFrame:
    """Load results by replacing whole races present in each delivery instead of upserting rows.

    Each delivery is prepared as in ``ingest_results``. Every race in the batch
    ends with exactly the batch's rows; races absent from it keep theirs. The
    table keeps race-range partitions (not one folder per race): only the
    ranges the batch touches are rewritten, other ranges keep their files.
    """
    wh = _warehouse(spark, "results-reload")
    source = LandingSource(landing)
    target = wh.processed("results_by_race")
    for file_date in delivery_dates(spark, source, [RESULTS]):
        batch = with_audit(prepare_batch(RESULTS, source.batch(spark, RESULTS, file_date)), DEFAULT_SOURCE,
                           utc_now(), file_date)
        rows = batch.select(*RELOAD_COLUMNS).withColumn(PARTITION_COLUMN,
                                                        race_range("race_id", range_width(spark, wh)))
        replace_groups(spark, rows, target, ["race_id"], wh.staging("results_by_race", file_date),
                       [PARTITION_COLUMN])
    return read_back(spark, target, "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                                    "position INT, points FLOAT, file_date STRING, race_range BIGINT"
                     ).select(*RELOAD_COLUMNS)


def _stored_results(spark: SparkSession, landing: str) -> tuple[Warehouse, str]:
    """Write the processed results table (as the loads leave it) and return where it is."""
    wh = _warehouse(spark, "results-changes")
    width = range_width(spark, wh)
    state = _processed(spark, landing, RESULTS).withColumn(PARTITION_COLUMN, race_range("race_id", width))
    write_path(state, wh.processed(RESULTS.name), RESULTS.partition_by)
    return wh, wh.processed(RESULTS.name)


def results_rescore(spark: SparkSession, landing: str) -> DataFrame:
    """Update results in place: every top-ten finish gets ``11 - position`` points."""
    wh, path = _stored_results(spark, landing)
    current = read_processed(spark, wh, RESULTS).withColumn(PARTITION_COLUMN,
                                                             race_range("race_id", range_width(spark, wh)))
    changed = update_where(current, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    staged_rewrite(spark, changed, path, wh.staging(RESULTS.name, "rescore"), RESULTS.partition_by, whole=True)
    return read_processed(spark, wh, RESULTS).select("result_id", "race_id", "position", "points")


def results_purge(spark: SparkSession, landing: str) -> DataFrame:
    """Delete results in place: finishes outside the top ten, then rows with zero points.

    The table is rewritten whole, so a race range left without rows disappears.
    """
    wh, path = _stored_results(spark, landing)
    current = read_processed(spark, wh, RESULTS).withColumn(PARTITION_COLUMN,
                                                             race_range("race_id", range_width(spark, wh)))
    kept = delete_where(delete_where(current, F.col("position") > 10), F.col("points") == 0)
    staged_rewrite(spark, kept, path, wh.staging(RESULTS.name, "purge"), RESULTS.partition_by, whole=True)
    return read_processed(spark, wh, RESULTS).select("result_id", "race_id", "driver_id", "position", "points")


# Streaming versions of the incremental loads ----------------------------------------------------------------------

def results_stream_upsert(spark: SparkSession, landing: str) -> DataFrame:
    """Processed results kept current from the results feed read as a stream."""
    out = streaming.results_stream_upsert(spark, landing)
    return out.select("result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date",
                      "ingestion_date")


def lap_times_stream_dedup(spark: SparkSession, landing: str) -> DataFrame:
    """One row per race, driver and lap from the lap feed read as a stream."""
    return streaming.lap_times_stream_dedup(spark, landing)


def live_driver_standings(spark: SparkSession, landing: str) -> DataFrame:
    """Season standings by driver id kept current as result rows stream in."""
    return streaming.live_driver_standings(spark, landing, _processed(spark, landing, RACES))


def driver_updates_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The driver master kept current from the change feed read as a stream."""
    return streaming.driver_updates_stream(spark, landing)


def lap_time_quantiles_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lap time per circuit."""
    return networks.lap_time_quantiles(_laps(spark, landing, ["milliseconds"]), _processed(spark, landing, RACES))


def distinct_drivers_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate distinct drivers who lapped each circuit in each season."""
    return networks.distinct_drivers(_laps(spark, landing, []), _processed(spark, landing, RACES))


def teammate_components(spark: SparkSession, landing: str) -> DataFrame:
    """Connected networks of team-mates across all seasons."""
    return networks.teammate_components(_results(spark, landing, "constructor_id"))


def top_ten_finish_model(spark: SparkSession, landing: str) -> DataFrame:
    """Held-out predictions of top-ten finishes from grid slot, qualifying and past form."""
    return finish_model.top_ten_predictions(*_results_and_races(spark, landing, "result_id", "grid", "position"),
                                            _processed(spark, landing, QUALIFYING))
