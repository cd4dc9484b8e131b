"""Expected-result SQL (DuckDB dialect) for the race and season reports."""

from paddock.plans.analysis_sql import RACE_RESULTS_STATE_SQL
from paddock.plans.racing_sql import PROCESSED_SQL, QUALIFYING_BEST_TIMES_SQL

CONSTRUCTOR_POINTS_SHARE_SQL = f"""
WITH {PROCESSED_SQL},
scored AS (
  SELECT race_year, constructorId AS constructor_id, coalesce(points, 0)::DOUBLE AS points
  FROM p_results JOIN p_races ON raceId = race_id
),
seasons AS (SELECT race_year, sum(points) AS season_points FROM scored GROUP BY race_year)
SELECT race_year, constructor_id, sum(points) AS points, season_points, sum(points) / nullif(season_points, 0) AS share
FROM scored JOIN seasons USING (race_year) GROUP BY race_year, constructor_id, season_points
"""

DNF_REASONS_SQL = f"""
WITH {PROCESSED_SQL},
retired AS (
  SELECT race_year, nullif(lower(trim(s.status, ' ')), '') AS cause
  FROM p_results r JOIN p_races ON r.raceId = race_id
  LEFT JOIN (SELECT * FROM status WHERE file_date = (SELECT max(file_date) FROM status)) s ON s.statusId = r.statusId
  WHERE r.position IS NULL
)
SELECT race_year, cause, count(*) AS retirements,
       count(*) / (SELECT count(*) FROM retired o WHERE o.race_year = retired.race_year)::DOUBLE AS share
FROM retired GROUP BY race_year, cause
"""

DRIVER_FIRST_WIN_SQL = f"""
WITH {PROCESSED_SQL},
days AS (SELECT raceId AS race_id, date AS race_day FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
wins AS (
  SELECT d.driver_id, d.name AS driver_name, ra.race_id, ra.name AS race_name, ra.race_year, race_day, date_of_birth,
         row_number() OVER (PARTITION BY d.driver_id ORDER BY ra.race_year, ra.round NULLS LAST, ra.race_id) AS nth
  FROM p_results r JOIN p_races ra ON r.raceId = ra.race_id JOIN p_drivers d ON d.driver_id = r.driverId
  JOIN days ON days.race_id = ra.race_id WHERE r.position = 1
)
SELECT driver_id, driver_name, race_id, race_name, race_year,
       year(race_day) - year(date_of_birth)
         - CASE WHEN strftime(race_day, '%m%d') < strftime(date_of_birth, '%m%d') THEN 1 ELSE 0 END AS age
FROM wins WHERE nth = 1
"""

PIT_LANE_TIME_LOSS_SQL = f"""
WITH {PROCESSED_SQL},
timed AS (
  SELECT s.raceId AS race_id, s.driverId AS driver_id, race_year, milliseconds,
         median(milliseconds) OVER (PARTITION BY s.raceId) AS race_median_ms
  FROM p_stops s JOIN p_races ON s.raceId = race_id WHERE milliseconds IS NOT NULL
),
teams AS (SELECT raceId, driverId, arg_min(struct_pack(t := constructorId), resultId).t AS constructor_id FROM p_results GROUP BY raceId, driverId)
SELECT race_id, constructor_id, race_year, count(*) AS stops, race_median_ms,
       sum(milliseconds - race_median_ms) AS lost_ms, median(milliseconds - race_median_ms) AS median_loss_ms
FROM timed JOIN teams ON race_id = raceId AND driver_id = driverId
WHERE constructor_id IS NOT NULL GROUP BY race_id, constructor_id, race_year, race_median_ms
"""

QUALIFYING_VS_RACE_PACE_SQL = f"""
WITH {PROCESSED_SQL},
quick AS (SELECT race_id, driver_id, min(best_ms) AS quali_ms FROM ({QUALIFYING_BEST_TIMES_SQL}) GROUP BY race_id, driver_id),
lap AS (SELECT raceId AS race_id, driverId AS driver_id, min(milliseconds) AS race_ms FROM p_laps GROUP BY raceId, driverId),
pace AS (SELECT * FROM quick JOIN lap USING (race_id, driver_id) WHERE quali_ms IS NOT NULL AND race_ms IS NOT NULL),
ranks AS (
  SELECT *, (SELECT 1 + count(*) FROM pace o WHERE o.race_id = p.race_id AND o.quali_ms < p.quali_ms) AS quali_rank,
            (SELECT 1 + count(*) FROM pace o WHERE o.race_id = p.race_id AND o.race_ms < p.race_ms) AS race_rank
  FROM pace p
)
SELECT race_id, driver_id, quali_ms, race_ms, race_ms - quali_ms AS gap_ms, quali_rank, race_rank,
       quali_rank - race_rank AS places_gained
FROM ranks
"""

RACE_SUMMARY_SQL = f"""
WITH {PROCESSED_SQL},
leaders AS (SELECT raceId, lap, min(driverId) AS leader FROM p_laps WHERE position = 1 GROUP BY raceId, lap),
changes AS (SELECT *, lag(leader) OVER (PARTITION BY raceId ORDER BY lap) AS before FROM leaders)
SELECT race_id, race_year, ra.name AS race_name, c.name AS circuit_name,
       (SELECT count(*) FROM p_results r WHERE r.raceId = race_id) AS entries,
       (SELECT count(*) FROM p_results r WHERE r.raceId = race_id AND position IS NOT NULL) AS finishers,
       (SELECT first(driverId ORDER BY resultId) FROM p_results r WHERE r.raceId = race_id AND position = 1) AS winner_id,
       (SELECT first(driverId ORDER BY resultId) FROM p_results r WHERE r.raceId = race_id AND grid = 1) AS pole_id,
       (SELECT first(driverId ORDER BY milliseconds, lap, driverId) FROM p_laps l WHERE l.raceId = race_id AND milliseconds IS NOT NULL) AS fastest_id,
       (SELECT count(*) FROM changes h WHERE h.raceId = race_id AND leader != before) AS lead_changes,
       (SELECT count(*) FROM p_stops s WHERE s.raceId = race_id) AS pit_stops
FROM p_races ra LEFT JOIN p_circuits c ON c.circuitId = ra.circuit_id
WHERE race_id IN (SELECT raceId FROM p_results)
"""

STINT_PACE_SQL = f"""
WITH {PROCESSED_SQL},
stop_laps AS (SELECT DISTINCT raceId, driverId, lap, 1 AS stopped FROM p_stops),
marked AS (
  SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, stopped,
         1 + (SELECT count(*) FROM stop_laps s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint
  FROM p_laps l LEFT JOIN stop_laps USING (raceId, driverId, lap)
),
paced AS (SELECT *, CASE WHEN lap != 1 AND stopped IS NULL THEN milliseconds END AS timed FROM marked)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, median(timed) AS median_ms,
       (count(timed) * sum(lap * timed::BIGINT) - sum(lap) FILTER (timed IS NOT NULL) * sum(timed))::DOUBLE
         / nullif(count(timed) * sum(lap * lap) FILTER (timed IS NOT NULL) - (sum(lap) FILTER (timed IS NOT NULL)) ** 2, 0) AS fade_ms
FROM paced GROUP BY race_id, driver_id, stint
"""

STANDINGS_IDENTITY_FAULTS_SQL = f"""
WITH {RACE_RESULTS_STATE_SQL},
named AS (
  SELECT race_year, driver_id, coalesce(points, 0)::DOUBLE AS points,
         dense_rank() OVER (ORDER BY race_year, driver_name, driver_nationality) AS line
  FROM race_results
),
held AS (SELECT DISTINCT race_year, driver_id, line FROM named)
SELECT race_year, driver_id, count(*) AS standings_lines,
       (SELECT count(DISTINCT o.driver_id) FROM held o JOIN held m ON m.line = o.line
        WHERE m.driver_id = h.driver_id AND m.race_year = h.race_year AND o.driver_id != h.driver_id) AS other_drivers,
       (SELECT sum(points) FROM named n WHERE n.driver_id = h.driver_id AND n.race_year = h.race_year) AS own_points,
       (SELECT sum(points) FROM named n WHERE n.line IN (SELECT line FROM held m WHERE m.driver_id = h.driver_id AND m.race_year = h.race_year)) AS shown_points
FROM held h GROUP BY race_year, driver_id HAVING standings_lines > 1 OR other_drivers > 0
"""
