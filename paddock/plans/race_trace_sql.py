"""Expected-result SQL (DuckDB dialect) for the race traces, title deciders and text column profiles."""

from paddock.plans.racing_sql import PROCESSED_SQL

RACE_GAPS_SQL = f"""
WITH {PROCESSED_SQL},
timed AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap,
         coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}') THEN
           split_part(time, ':', 1)::BIGINT * 60000 + replace(split_part(time, ':', 2), '.', '')::BIGINT END) AS ms
  FROM p_laps WHERE lap >= 1
),
summed AS (
  SELECT a.race_id, a.driver_id, a.lap, CASE WHEN count(b.ms) = a.lap THEN sum(b.ms) END::BIGINT AS elapsed_ms
  FROM timed a JOIN timed b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap <= a.lap
  GROUP BY a.race_id, a.driver_id, a.lap
)
SELECT a.race_id, a.driver_id, a.lap, a.elapsed_ms,
       CASE WHEN a.elapsed_ms IS NOT NULL THEN 1 + count(b.driver_id) END::INT AS place,
       CASE WHEN a.elapsed_ms IS NOT NULL THEN a.elapsed_ms - coalesce(min(b.elapsed_ms), a.elapsed_ms) END AS gap_ms,
       a.elapsed_ms - max(b.elapsed_ms) AS interval_ms
FROM summed a LEFT JOIN summed b ON a.race_id = b.race_id AND a.lap = b.lap AND b.elapsed_ms < a.elapsed_ms
GROUP BY a.race_id, a.driver_id, a.lap, a.elapsed_ms
"""

OVERTAKES_SQL = f"""
WITH {PROCESSED_SQL},
moves AS (
  SELECT n.raceId AS race_id, n.driverId AS driver_id, n.lap, n.position AS now, b.position AS was
  FROM p_laps n JOIN p_laps b ON n.raceId = b.raceId AND n.driverId = b.driverId AND b.lap = n.lap - 1
  WHERE NOT EXISTS (FROM p_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (n.lap, n.lap - 1))
),
passes AS (
  SELECT a.race_id, a.driver_id AS winner, b.driver_id AS loser
  FROM moves a JOIN moves b USING (race_id, lap) WHERE a.was > b.was AND a.now < b.now
)
SELECT race_id, driver_id,
       (SELECT count(*) FROM passes p WHERE p.race_id = e.race_id AND winner = driver_id) AS made,
       (SELECT count(*) FROM passes p WHERE p.race_id = e.race_id AND loser = driver_id) AS suffered,
       (SELECT count(DISTINCT loser) FROM passes p WHERE p.race_id = e.race_id AND winner = driver_id) AS rivals
FROM (SELECT DISTINCT raceId AS race_id, driverId AS driver_id FROM p_laps) e
"""

TITLE_DECIDER_SQL = f"""
WITH {PROCESSED_SQL},
scored AS (
  SELECT race_year, race_id, driverId AS driver_id, sum(coalesce(points, 0))::DOUBLE AS points, count(*) FILTER (position = 1) AS wins
  FROM p_results JOIN p_races ON raceId = race_id WHERE driverId IS NOT NULL GROUP BY ALL
),
calendar AS (
  SELECT race_year, race_id, round, row_number() OVER (PARTITION BY race_year ORDER BY round NULLS LAST, race_id) AS nth,
         count(*) OVER (PARTITION BY race_year) AS races
  FROM p_races WHERE race_year NOT IN (SELECT race_year FROM p_races WHERE race_id NOT IN (SELECT race_id FROM scored))
),
champions AS (
  SELECT race_year, first(driver_id ORDER BY points DESC, wins DESC, driver_id) AS champion_id
  FROM (SELECT race_year, driver_id, sum(points) AS points, sum(wins) AS wins FROM scored GROUP BY ALL) GROUP BY ALL
),
standing AS (
  SELECT c.race_year, c.nth, d.driver_id, coalesce(sum(s.points), 0) AS so_far
  FROM calendar c JOIN (SELECT DISTINCT race_year, driver_id FROM scored) d USING (race_year)
  JOIN calendar e ON e.race_year = c.race_year AND e.nth <= c.nth
  LEFT JOIN scored s ON s.race_id = e.race_id AND s.driver_id = d.driver_id GROUP BY ALL
),
leads AS (
  SELECT race_year, nth, champion_id, max(so_far) FILTER (driver_id = champion_id) - max(so_far) FILTER (driver_id <> champion_id) AS lead
  FROM standing JOIN champions USING (race_year) GROUP BY ALL
),
opened AS (
  SELECT c.race_year, c.nth, coalesce(sum(best), 0) AS left_over
  FROM calendar c LEFT JOIN (SELECT race_year, nth, max(points) AS best FROM calendar JOIN scored USING (race_year, race_id) GROUP BY ALL) l
    ON l.race_year = c.race_year AND l.nth > c.nth GROUP BY ALL
)
SELECT race_year, champion_id, race_id, round, (races - nth)::INT AS races_left, lead
FROM calendar JOIN leads USING (race_year, nth) JOIN opened USING (race_year, nth)
WHERE lead IS NULL OR lead > left_over OR nth = races
QUALIFY row_number() OVER (PARTITION BY race_year ORDER BY nth) = 1
"""

#: Text columns of each feed.
TEXT_COLUMNS = {
    "circuits": ["circuitRef", "name", "location", "country", "url"], "races": ["name", "time", "url"],
    "constructors": ["constructorRef", "name", "nationality", "url"],
    "drivers": ["driverRef", "code", "name.forename", "name.surname", "nationality", "url"],
    "results": ["positionText", "time", "fastestLapTime", "fastestLapSpeed"], "pit_stops": ["time", "duration"],
    "lap_times": ["time"], "qualifying": ["q1", "q2", "q3"],
}
_TEXTS = " UNION ALL ".join(f"SELECT '{feed}' AS feed, file_date, '{c}' AS column_name, {c} AS value FROM {feed}"
                            for feed, columns in TEXT_COLUMNS.items() for c in columns)

TEXT_COLUMN_PROFILE_SQL = f"""
WITH texts AS ({_TEXTS}),
forms AS (
  SELECT feed, file_date, column_name, lower(trim(value, ' ')) AS form, count(DISTINCT value) AS spellings FROM texts WHERE value IS NOT NULL GROUP BY ALL
)
SELECT feed, file_date, column_name, count(*) AS filled, min(value) AS min_text, max(value) AS max_text, min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length, count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded,
       coalesce((SELECT sum(spellings) FROM forms f WHERE spellings > 1 AND f.feed = texts.feed AND f.file_date = texts.file_date
                 AND f.column_name = texts.column_name), 0)::BIGINT AS variants
FROM texts WHERE value IS NOT NULL GROUP BY ALL
"""
