"""Expected-result SQL (DuckDB dialect) for the processed tables, race statistics, venues, driver list and audits.

Each constant runs over the raw feed tables registered under their feed names
and states what the matching job returns. The processed tables are restated
here from their rules: dimensions as the last delivery left them, facts as
the latest delivery of each key after the per-batch de-duplication.
"""

PROCESSED_SQL = """
last_delivery AS (SELECT max(file_date) AS d FROM results),
p_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn FROM (
      SELECT * EXCLUDE (rn1) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn1
        FROM results r) WHERE rn1 = 1)) WHERE rn = 1
),
p_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn FROM lap_times)
  WHERE rn = 1
),
p_stops AS (
  SELECT * EXCLUDE (rn, duration),
         CASE WHEN regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?') THEN CAST(duration AS DOUBLE) END AS duration
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
        FROM pit_stops) WHERE rn = 1
),
p_qualifying AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn FROM qualifying)
  WHERE rn = 1
),
p_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         CASE WHEN date IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN date + CAST(time AS TIME) END AS race_timestamp
  FROM races WHERE file_date = (SELECT max(file_date) FROM races)
),
p_circuits AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
p_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, code, name.forename || ' ' || name.surname AS name,
         dob AS date_of_birth, nationality
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
),
p_constructors AS (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors))"""

INGEST_RESULTS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM p_results
"""

INGEST_LAP_TIMES_SQL = f"""
WITH {PROCESSED_SQL}
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date FROM p_laps
"""

INGEST_PIT_STOPS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date FROM p_stops
"""

INGEST_QUALIFYING_SQL = f"""
WITH {PROCESSED_SQL}
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       position, q1, q2, q3, file_date FROM p_qualifying
"""

INGEST_RACES_SQL = f"""
WITH {PROCESSED_SQL}
SELECT * FROM p_races
"""

INGEST_DRIVERS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT * FROM p_drivers
"""

LAP_TIME_STATS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT raceId AS race_id, driverId AS driver_id, count(*)::BIGINT AS laps, count(milliseconds)::BIGINT AS timed_laps,
       min(milliseconds) AS best_ms, sum(milliseconds)::BIGINT AS total_ms, avg(milliseconds) AS mean_ms
FROM p_laps GROUP BY raceId, driverId
"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH {PROCESSED_SQL},
best AS (SELECT raceId, min(milliseconds) AS m FROM p_laps GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, min(l.lap) AS lap, min(l.milliseconds) AS milliseconds
FROM p_laps l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.m
GROUP BY l.raceId, l.driverId
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH {PROCESSED_SQL},
placed AS (SELECT r.circuit_id, l.raceId AS race_id, r.race_year, l.driverId AS driver_id, l.lap, l.milliseconds
           FROM p_laps l JOIN p_races r ON r.race_id = l.raceId
           WHERE r.circuit_id IS NOT NULL AND l.milliseconds IS NOT NULL)
SELECT * FROM placed p WHERE milliseconds = (SELECT min(milliseconds) FROM placed q WHERE q.circuit_id = p.circuit_id)
"""

LAPS_LED_SQL = f"""
WITH {PROCESSED_SQL}
SELECT r.race_year, l.driverId AS driver_id, count(*)::BIGINT AS laps_led, count(DISTINCT l.raceId)::BIGINT AS races_led
FROM p_laps l JOIN p_races r ON r.race_id = l.raceId WHERE l.position = 1 GROUP BY r.race_year, l.driverId
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH {PROCESSED_SQL}
SELECT raceId AS race_id, driverId AS driver_id, count(*)::BIGINT AS stops, sum(duration) AS total_duration,
       sum(milliseconds)::BIGINT AS total_ms, max(milliseconds) AS longest_ms
FROM p_stops GROUP BY raceId, driverId
"""

PIT_STOP_TEAM_RANKING_SQL = f"""
WITH {PROCESSED_SQL},
team AS (SELECT raceId, driverId, constructorId FROM (
           SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) AS rn
           FROM p_results WHERE driverId IS NOT NULL) WHERE rn = 1),
med AS (SELECT r.race_year, t.constructorId AS constructor_id, count(*)::BIGINT AS stops,
               quantile_cont(s.milliseconds, 0.5)::DOUBLE AS median_ms
        FROM p_stops s JOIN team t ON t.raceId = s.raceId AND t.driverId = s.driverId
        JOIN p_races r ON r.race_id = s.raceId
        WHERE s.milliseconds IS NOT NULL GROUP BY r.race_year, t.constructorId)
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY median_ms)::INTEGER AS team_rank FROM med
"""

QUALIFYING_BEST_TIMES_SQL = f"""
WITH {PROCESSED_SQL},
parsed AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
              THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END AS t1,
         CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
              THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END AS t2,
         CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
              THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END AS t3
  FROM p_qualifying)
SELECT qualify_id, race_id, driver_id, least(t1, t2, t3) AS best_ms,
       CASE WHEN t1 = least(t1, t2, t3) THEN 'q1' WHEN t2 = least(t1, t2, t3) THEN 'q2'
            WHEN t3 = least(t1, t2, t3) THEN 'q3' END AS best_session,
       ((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT)::INTEGER AS sessions
FROM parsed
"""

_WITH_SEASON = """
season_results AS (SELECT r.*, ra.race_year, ra.round FROM p_results r JOIN p_races ra ON ra.race_id = r.raceId)"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON}
SELECT driverId AS driver_id, count(DISTINCT raceId)::BIGINT AS starts,
       count(DISTINCT CASE WHEN position = 1 THEN raceId END)::BIGINT AS wins,
       count(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN raceId END)::BIGINT AS podiums,
       sum(points)::DOUBLE AS points, min(race_year) AS first_year, max(race_year) AS last_year,
       count(DISTINCT race_year)::BIGINT AS seasons
FROM season_results WHERE driverId IS NOT NULL GROUP BY driverId
"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON}
SELECT race_year, constructorId AS constructor_id, count(*)::BIGINT AS entries, count(position)::BIGINT AS finished,
       (count(*) - count(position))::DOUBLE / count(*) AS dnf_rate
FROM season_results GROUP BY race_year, constructorId
"""

GRID_VS_FINISH_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON}
SELECT race_year, driverId AS driver_id, count(*)::BIGINT AS races, sum(grid - position)::BIGINT AS gained,
       max(grid - position)::INTEGER AS best_gain
FROM season_results WHERE grid > 0 AND position IS NOT NULL AND driverId IS NOT NULL GROUP BY race_year, driverId
"""

POLE_CONVERSION_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON},
per_race AS (SELECT race_year, raceId, bool_or(grid = 1) AS pole, bool_or(grid = 1 AND position = 1) AS conv
             FROM season_results GROUP BY race_year, raceId)
SELECT race_year, count(*)::BIGINT AS poles, count(*) FILTER (WHERE conv)::BIGINT AS converted,
       (count(*) FILTER (WHERE conv))::DOUBLE / count(*) AS conversion_rate
FROM per_race WHERE pole GROUP BY race_year
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON},
best AS (SELECT race_year, raceId, constructorId, driverId, min(position) AS pos FROM season_results
         WHERE driverId IS NOT NULL AND constructorId IS NOT NULL AND position IS NOT NULL
         GROUP BY race_year, raceId, constructorId, driverId)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*)::BIGINT AS races, count(*) FILTER (WHERE a.pos < b.pos)::BIGINT AS a_ahead,
       count(*) FILTER (WHERE b.pos < a.pos)::BIGINT AS b_ahead
FROM best a JOIN best b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON},
per_race AS (SELECT race_year, driverId AS driver_id, raceId AS race_id, round, sum(coalesce(points, 0))::DOUBLE AS race_points
             FROM season_results WHERE driverId IS NOT NULL GROUP BY race_year, driverId, raceId, round)
SELECT *, sum(race_points) OVER (PARTITION BY race_year, driver_id ORDER BY round NULLS FIRST, race_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_points
FROM per_race
"""

RACE_WINNING_MARGINS_SQL = f"""
WITH {PROCESSED_SQL}, {_WITH_SEASON},
winner AS (SELECT raceId, driverId FROM (
             SELECT raceId, driverId, row_number() OVER (PARTITION BY raceId ORDER BY resultId) AS rn
             FROM season_results WHERE position = 1) WHERE rn = 1),
ms AS (SELECT raceId, race_year, min(CASE WHEN position = 1 THEN milliseconds END) AS m1,
              min(CASE WHEN position = 2 THEN milliseconds END) AS m2
       FROM season_results GROUP BY raceId, race_year)
SELECT ms.raceId AS race_id, ms.race_year, w.driverId AS winner_id, (m2 - m1)::BIGINT AS margin_ms
FROM ms JOIN winner w ON w.raceId = ms.raceId
"""

_VENUES = """
c AS (SELECT circuitId AS circuit_id, name AS circuit_name, location, country FROM p_circuits WHERE circuitId < 70),
s AS (SELECT race_id, name AS race_name, round, circuit_id AS race_circuit_id FROM p_races WHERE race_year = 2019)"""


def _venue_sql(how: str) -> str:
    return f"""
WITH {PROCESSED_SQL}, {_VENUES}
SELECT c.circuit_id, c.circuit_name, c.location, c.country, s.race_id, s.race_name, s.round
FROM c {how} JOIN s ON c.circuit_id = s.race_circuit_id
"""


SEASON_RACE_CIRCUITS_SQL = _venue_sql("INNER")
CIRCUITS_LEFT_RACES_SQL = _venue_sql("LEFT")
RACES_RIGHT_CIRCUITS_SQL = _venue_sql("RIGHT")
CIRCUIT_RACE_FULL_SQL = _venue_sql("FULL OUTER")
CIRCUITS_WITH_RACES_SQL = f"""
WITH {PROCESSED_SQL}, {_VENUES}
SELECT * FROM c WHERE EXISTS (SELECT 1 FROM s WHERE s.race_circuit_id = c.circuit_id)
"""
CIRCUITS_WITHOUT_RACES_SQL = f"""
WITH {PROCESSED_SQL}, {_VENUES}
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.race_circuit_id = c.circuit_id)
"""
CIRCUIT_RACE_PAIRS_SQL = f"""
WITH {PROCESSED_SQL}, {_VENUES}
SELECT c.circuit_id, s.race_id, coalesce(s.race_circuit_id = c.circuit_id, false) AS hosted FROM c CROSS JOIN s
"""

NATIONALITY_DRIVER_COUNTS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT nationality, count(*)::BIGINT AS driver_count FROM p_drivers GROUP BY nationality HAVING count(*) > 100
"""

YOUNGEST_DRIVERS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT driver_id, name, date_of_birth, nationality FROM p_drivers
WHERE date_of_birth = (SELECT max(date_of_birth) FROM p_drivers)
"""

DRIVER_AGE_RANK_SQL = f"""
WITH {PROCESSED_SQL}
SELECT nationality, driver_id, name, date_of_birth,
       rank() OVER (PARTITION BY nationality ORDER BY date_of_birth DESC NULLS LAST)::INTEGER AS age_rank
FROM p_drivers
"""

DRIVER_NAME_PARTS_SQL = f"""
WITH {PROCESSED_SQL}
SELECT driver_id, string_split(name, ' ')[1] AS forename,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS surname,
       driver_ref || '-' || code AS new_driver_ref, strftime(date_of_birth, '%d-%m-%Y') AS formatted_date,
       (date_of_birth + INTERVAL 10 DAY)::DATE AS added_date, month(date_of_birth)::INTEGER AS birth_month
FROM p_drivers
"""

DUPLICATE_RESULT_KEYS_SQL = f"""
WITH {PROCESSED_SQL},
c AS (SELECT raceId, driverId, count(*) AS n FROM p_results WHERE driverId IS NOT NULL GROUP BY raceId, driverId
      HAVING count(*) > 1)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, c.n::BIGINT AS copies, r.file_date
FROM p_results r JOIN c ON c.raceId = r.raceId AND c.driverId = r.driverId
"""

ROWS_PER_RACE_SQL = f"""
WITH {PROCESSED_SQL}
SELECT raceId AS race_id, count(*)::BIGINT AS result_rows, count(DISTINCT driverId)::BIGINT AS drivers
FROM p_results GROUP BY raceId
"""

ORPHAN_RESULTS_SQL = f"""
WITH {PROCESSED_SQL},
flags AS (
  SELECT resultId AS result_id, raceId AS race_id,
         NOT EXISTS (SELECT 1 FROM p_races x WHERE x.race_id = r.raceId) AS missing_race,
         NOT EXISTS (SELECT 1 FROM p_drivers x WHERE x.driver_id = r.driverId) AS missing_driver,
         NOT EXISTS (SELECT 1 FROM p_constructors x WHERE x.constructorId = r.constructorId) AS missing_constructor
  FROM p_results r)
SELECT * FROM flags WHERE missing_race OR missing_driver OR missing_constructor
"""

RESULT_CORRECTIONS_SQL = """
WITH k AS (SELECT DISTINCT resultId, raceId, file_date, position, points FROM results),
o AS (SELECT *, lag(position) OVER w AS old_position, lag(points) OVER w AS old_points, lag(file_date) OVER w AS prev
      FROM k WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date))
SELECT resultId AS result_id, raceId AS race_id, file_date, old_position, position AS new_position,
       old_points, points AS new_points
FROM o WHERE prev IS NOT NULL AND (position IS DISTINCT FROM old_position OR points IS DISTINCT FROM old_points)
"""

LATE_RESULTS_SQL = f"""
WITH {PROCESSED_SQL},
dates AS (SELECT DISTINCT file_date FROM results),
due AS (SELECT r.race_id, r.race_year,
               (SELECT min(file_date) FROM dates WHERE file_date >= strftime(r.race_timestamp, '%Y-%m-%d')) AS due_date
        FROM p_races r WHERE r.race_timestamp IS NOT NULL),
counts AS (SELECT file_date, raceId, count(*)::BIGINT AS rows FROM results GROUP BY file_date, raceId)
SELECT c.file_date, c.raceId AS race_id, d.race_year, d.due_date, c.rows
FROM counts c JOIN due d ON d.race_id = c.raceId WHERE d.due_date IS NOT NULL AND c.file_date > d.due_date
"""

_PROFILED = ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionOrder",
             "points", "laps", "milliseconds", "fastestLap", "rank", "statusId"]

FEED_PROFILE_SQL = "WITH b AS (SELECT * FROM results WHERE file_date = (SELECT min(file_date) FROM results))\n" + (
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM b"
        for c in _PROFILED))

# Fields each feed declares non-null; pit stop durations must also be plain decimals.
_REQUIRED = {
    "circuits": ["circuitId"],
    "races": ["raceId"],
    "drivers": ["driverId"],
    "results": ["resultId"],
    "pit_stops": ["raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds"],
    "lap_times": ["raceId", "driverId", "lap", "position", "time", "milliseconds"],
    "qualifying": ["qualifyId"],
}


def _bad(feed: str, column: str) -> str:
    if (feed, column) == ("pit_stops", "duration"):
        return "duration IS NULL OR NOT regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?')"
    return f"{column} IS NULL"


FEED_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, file_date, '{column}' AS column_name, "
    f"count(*) FILTER (WHERE {_bad(feed, column)})::BIGINT AS bad_rows, count(*)::BIGINT AS total_rows "
    f"FROM {feed} GROUP BY file_date"
    for feed, columns in _REQUIRED.items() for column in columns)
