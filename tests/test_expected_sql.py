"""Each read-only job against expected-result SQL run in DuckDB over the same feed tables."""

import pytest

from paddock.plans import driver_master_sql as dm
from paddock.plans import jobs
from paddock.plans import race_reports_sql as rr
from paddock.plans import race_trace_sql as rt
from paddock.plans import racing_sql as rs
from tests.compare import assert_same, duck

CASES = [
    ("lap_time_stats", rs.LAP_TIME_STATS_SQL, None),
    ("fastest_lap_per_race", rs.FASTEST_LAP_PER_RACE_SQL, None),
    ("circuit_lap_records", rs.CIRCUIT_LAP_RECORDS_SQL, None),
    ("laps_led", rs.LAPS_LED_SQL, None),
    ("pit_stop_summary", rs.PIT_STOP_SUMMARY_SQL, None),
    ("pit_stop_team_ranking", rs.PIT_STOP_TEAM_RANKING_SQL, None),
    ("qualifying_best_times", rs.QUALIFYING_BEST_TIMES_SQL, None),
    ("driver_career_summary", rs.DRIVER_CAREER_SUMMARY_SQL, None),
    ("constructor_reliability", rs.CONSTRUCTOR_RELIABILITY_SQL, None),
    ("grid_vs_finish", rs.GRID_VS_FINISH_SQL, None),
    ("pole_conversion", rs.POLE_CONVERSION_SQL, None),
    ("teammate_head_to_head", rs.TEAMMATE_HEAD_TO_HEAD_SQL, None),
    ("championship_progression", rs.CHAMPIONSHIP_PROGRESSION_SQL, None),
    ("race_winning_margins", rs.RACE_WINNING_MARGINS_SQL, None),
    ("season_race_circuits", rs.SEASON_RACE_CIRCUITS_SQL, None),
    ("circuits_left_races", rs.CIRCUITS_LEFT_RACES_SQL, None),
    ("races_right_circuits", rs.RACES_RIGHT_CIRCUITS_SQL, None),
    ("circuit_race_full", rs.CIRCUIT_RACE_FULL_SQL, None),
    ("circuits_with_races", rs.CIRCUITS_WITH_RACES_SQL, None),
    ("circuits_without_races", rs.CIRCUITS_WITHOUT_RACES_SQL, None),
    ("circuit_race_pairs", rs.CIRCUIT_RACE_PAIRS_SQL, None),
    ("nationality_driver_counts", rs.NATIONALITY_DRIVER_COUNTS_SQL, None),
    ("youngest_drivers", rs.YOUNGEST_DRIVERS_SQL, None),
    ("driver_age_rank", rs.DRIVER_AGE_RANK_SQL, None),
    ("driver_name_parts", rs.DRIVER_NAME_PARTS_SQL, None),
    ("duplicate_result_keys", rs.DUPLICATE_RESULT_KEYS_SQL, None),
    ("rows_per_race", rs.ROWS_PER_RACE_SQL, None),
    ("orphan_results", rs.ORPHAN_RESULTS_SQL, None),
    ("result_corrections", rs.RESULT_CORRECTIONS_SQL, None),
    ("late_results", rs.LATE_RESULTS_SQL, None),
    ("feed_profile", rs.FEED_PROFILE_SQL, None),
    ("feed_validation", rs.FEED_VALIDATION_SQL, None),
    ("constructor_points_share", rr.CONSTRUCTOR_POINTS_SHARE_SQL, None),
    ("dnf_reasons", rr.DNF_REASONS_SQL, None),
    ("driver_first_win", rr.DRIVER_FIRST_WIN_SQL, None),
    ("pit_lane_time_loss", rr.PIT_LANE_TIME_LOSS_SQL, None),
    ("qualifying_vs_race_pace", rr.QUALIFYING_VS_RACE_PACE_SQL, None),
    ("race_summary", rr.RACE_SUMMARY_SQL, None),
    ("stint_pace", rr.STINT_PACE_SQL, None),
    ("standings_identity_faults", rr.STANDINGS_IDENTITY_FAULTS_SQL, None),
    ("race_gaps", rt.RACE_GAPS_SQL, None),
    ("overtakes", rt.OVERTAKES_SQL, None),
    ("title_decider", rt.TITLE_DECIDER_SQL, None),
    ("text_column_profile", rt.TEXT_COLUMN_PROFILE_SQL, None),
    ("driver_updates_merge", dm.DRIVER_UPDATES_MERGE_SQL, None),
    ("driver_updates_partial_merge", dm.DRIVER_UPDATES_PARTIAL_MERGE_SQL, None),
    ("driver_insert_missing", dm.DRIVER_INSERT_MISSING_SQL, None),
    ("driver_history", dm.DRIVER_HISTORY_SQL, None),
    ("driver_history_versions", dm.DRIVER_HISTORY_VERSIONS_SQL, None),
    ("drivers_as_of_version", dm.DRIVERS_AS_OF_VERSION_SQL, None),
    ("drivers_as_of_time", dm.DRIVERS_AS_OF_TIME_SQL, None),
    ("drivers_restore_missing", dm.DRIVERS_RESTORE_MISSING_SQL, None),
    ("driver_history_expire", dm.DRIVER_HISTORY_EXPIRE_SQL, None),
    ("driver_update_log", dm.DRIVER_UPDATE_LOG_SQL, None),
    ("ingest_results", rs.INGEST_RESULTS_SQL, None),
    ("ingest_lap_times", rs.INGEST_LAP_TIMES_SQL, None),
    ("ingest_pit_stops", rs.INGEST_PIT_STOPS_SQL, None),
    ("ingest_qualifying", rs.INGEST_QUALIFYING_SQL, None),
    ("ingest_races", rs.INGEST_RACES_SQL, ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"]),
    ("ingest_drivers", rs.INGEST_DRIVERS_SQL,
     ["driver_id", "driver_ref", "code", "name", "date_of_birth", "nationality"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,expected,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, scale, name, expected, columns):
    landing = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, landing)
    cols = columns or [c for c in df.columns if c not in ("data_source", "ingestion_date")]
    assert_same(df, duck(landing), expected, cols)
