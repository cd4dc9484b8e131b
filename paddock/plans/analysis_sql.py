"""Expected-result SQL (DuckDB dialect) for the reporting tables and analyses.

Each constant states over the raw feed tables, registered under their feed
names, what a job returns; the tests run it in DuckDB and compare. They
avoid DuckDB/Spark differences on purpose: half-up rounding is written with
integer arithmetic, FLOAT-to-INT casts truncate explicitly, and ``||`` keeps
NULL-in, NULL-out concatenation.
"""

# Per-delivery results after de-duplication: lowest result id per (delivery, race, driver).
RESULT_BATCHES_SQL = """
result_batches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results r) WHERE rn = 1
)"""

# calculated_race_results after merging every delivery in date order.
CALCULATED_STATE_SQL = RESULT_BATCHES_SQL + """,
scored AS (
  SELECT r.file_date, r.raceId AS race_id, r.driverId AS driver_id, ra.year AS race_year, c.name AS team_name,
         d.nationality, d.name.forename || ' ' || d.name.surname AS driver_name, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points
  FROM result_batches r
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  WHERE r.position <= 10
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date) AS first_rn,
            row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS last_rn
  FROM scored
),
calculated AS (
  SELECT f.race_year, f.team_name, f.nationality, f.driver_id, f.driver_name, f.race_id,
         l.position, l.points, l.calculated_points
  FROM ordered f JOIN ordered l ON f.race_id = l.race_id AND f.driver_id = l.driver_id
  WHERE f.first_rn = 1 AND l.last_rn = 1
)"""


def _half_up(total: str, count: str) -> str:
    return f"(({total}) * 200 + ({count})) // (2 * ({count})) / 100.0"


CALCULATED_RACE_RESULTS_SQL = f"""
WITH {CALCULATED_STATE_SQL}
SELECT race_year, team_name, nationality, driver_id, driver_name, race_id, position, points, calculated_points
FROM calculated
"""

DOMINANT_DRIVERS_SQL = f"""
WITH {CALCULATED_STATE_SQL}
SELECT driver_name, count(*)::BIGINT AS num_races, sum(calculated_points)::BIGINT AS total_points,
       {_half_up('sum(calculated_points)', 'count(*)')} AS points_per_race
FROM calculated GROUP BY driver_name HAVING count(*) > 50
"""

DOMINANT_DRIVERS_ERA_SQL = f"""
WITH {CALCULATED_STATE_SQL},
eras AS (SELECT * FROM (VALUES (2011, 2020), (2001, 2010)) t(era_start, era_end))
SELECT era_start::INTEGER AS era_start, era_end::INTEGER AS era_end, driver_name, count(*)::BIGINT AS num_races,
       sum(calculated_points)::BIGINT AS total_points,
       {_half_up('sum(calculated_points)', 'count(*)')} AS points_per_race
FROM calculated JOIN eras ON race_year BETWEEN era_start AND era_end
GROUP BY era_start, era_end, driver_name HAVING count(*) > 50
"""

DOMINANT_TEAMS_SQL = f"""
WITH {CALCULATED_STATE_SQL}
SELECT team_name, count(*)::BIGINT AS num_races, sum(calculated_points)::BIGINT AS total_points,
       {_half_up('sum(calculated_points)', 'count(calculated_points)')} AS avg_points
FROM calculated GROUP BY team_name HAVING count(*) >= 50
"""

DOMINANT_TEAMS_ERA_SQL = f"""
WITH {CALCULATED_STATE_SQL},
eras AS (SELECT * FROM (VALUES (2011, 2020), (2001, 2010), (1950, 2000)) t(era_start, era_end))
SELECT era_start::INTEGER AS era_start, era_end::INTEGER AS era_end, team_name, count(*)::BIGINT AS num_races,
       sum(calculated_points)::BIGINT AS total_points,
       {_half_up('sum(calculated_points)', 'count(calculated_points)')} AS avg_points
FROM calculated JOIN eras ON race_year BETWEEN era_start AND era_end
GROUP BY era_start, era_end, team_name HAVING count(*) >= 50
"""


def _ranked_sql(entity: str, min_races: int, rank_name: str) -> str:
    return f"""
figures AS (
  SELECT {entity}, count(*)::BIGINT AS num_races, sum(calculated_points)::BIGINT AS total_points,
         sum(calculated_points) AS s, count(calculated_points) AS n
  FROM calculated GROUP BY {entity} HAVING count(*) >= {min_races}
),
ranked AS (
  SELECT a.{entity}, a.num_races, a.total_points, {_half_up('a.s', 'a.n')} AS avg_points,
         (1 + (SELECT count(*) FROM figures b WHERE b.s * a.n > a.s * b.n))::INTEGER AS {rank_name}
  FROM figures a
)"""


RANKED_DRIVERS_SQL = f"""
WITH {CALCULATED_STATE_SQL}, {_ranked_sql('driver_name', 50, 'driver_rank')}
SELECT * FROM ranked
"""

RANKED_TEAMS_SQL = f"""
WITH {CALCULATED_STATE_SQL}, {_ranked_sql('team_name', 100, 'team_rank')}
SELECT * FROM ranked
"""


def _by_year_sql(entity: str, min_races: int, rank_name: str) -> str:
    return f"""
WITH {CALCULATED_STATE_SQL}, {_ranked_sql(entity, min_races, rank_name)}
SELECT race_year::INTEGER AS race_year, {entity}, count(*)::BIGINT AS num_races,
       sum(calculated_points)::BIGINT AS total_points,
       {_half_up('sum(calculated_points)', 'count(calculated_points)')} AS avg_points
FROM calculated
WHERE {entity} IN (SELECT {entity} FROM ranked WHERE {rank_name} <= 10 AND {entity} IS NOT NULL)
GROUP BY race_year, {entity}
"""


TOP_DRIVERS_BY_YEAR_SQL = _by_year_sql("driver_name", 50, "driver_rank")
TOP_TEAMS_BY_YEAR_SQL = _by_year_sql("team_name", 100, "team_rank")

# race_results after every delivery's refresh: each delivery's results with the dimensions of that delivery,
# then per (race, driver) the latest delivery.
RACE_RESULTS_STATE_SQL = RESULT_BATCHES_SQL + """,
joined AS (
  SELECT r.raceId AS race_id, r.driverId AS driver_id, ra.year AS race_year, ra.name AS race_name,
         ci.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, c.name AS team, r.grid,
         r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date
  FROM result_batches r
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
),
race_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS rn FROM joined)
  WHERE rn = 1
)"""

RACE_RESULTS_SQL = f"""
WITH {RACE_RESULTS_STATE_SQL}
SELECT * FROM race_results
"""


def _standings_sql(keys: str) -> str:
    return f"""
WITH {RACE_RESULTS_STATE_SQL},
grouped AS (
  SELECT {keys}, sum(points)::DOUBLE AS total_points, count(*) FILTER (WHERE position = 1)::BIGINT AS wins
  FROM race_results GROUP BY {keys}
)
SELECT race_year::INTEGER AS race_year, {keys.replace('race_year, ', '')}, total_points, wins,
       rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC)::INTEGER AS rank
FROM grouped
"""


DRIVER_STANDINGS_SQL = _standings_sql("race_year, driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("race_year, team")

SEASON_DRIVER_SUMMARY_SQL = f"""
WITH {RACE_RESULTS_STATE_SQL},
grouped AS (
  SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points, count(DISTINCT race_name)::BIGINT AS num_races
  FROM race_results WHERE race_year BETWEEN 2010 AND 2020 GROUP BY race_year, driver_name
)
SELECT race_year::INTEGER AS race_year, driver_name, total_points, num_races,
       rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST)::INTEGER AS driver_rank
FROM grouped
"""
