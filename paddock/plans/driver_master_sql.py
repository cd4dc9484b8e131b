"""Expected-result SQL (DuckDB dialect) for the driver master jobs.

Written by brute force on purpose: the state of every driver is restated at
every version (its last winning change at or before that version), and each
answer is read off those states, independently of the window-based history
the jobs use.
"""

STATES_SQL = """
v AS (SELECT change_date, row_number() OVER (ORDER BY change_date) AS version
      FROM (SELECT DISTINCT change_date FROM driver_updates)),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT u.*, row_number() OVER (PARTITION BY driverId, change_date ORDER BY updated_at DESC) AS rn
        FROM driver_updates u) WHERE rn = 1),
wv AS (SELECT w.*, v.version FROM w JOIN v USING (change_date)),
states AS (
  SELECT k, driverId, forename, surname, dob, change_type, updated_at FROM (
    SELECT v.version AS k, x.*, row_number() OVER (PARTITION BY v.version, x.driverId ORDER BY x.version DESC) AS rn
    FROM v JOIN wv x ON x.version <= v.version) WHERE rn = 1
),
present AS (SELECT * FROM states WHERE change_type = 'upsert'),
last_k AS (SELECT max(version) AS n FROM v)"""

DRIVER_UPDATES_MERGE_SQL = f"""
WITH {STATES_SQL}
SELECT driverId AS driver_id, forename, surname, dob, updated_at FROM present WHERE k = (SELECT n FROM last_k)
"""

DRIVER_HISTORY_SQL = f"""
WITH {STATES_SQL},
starts AS (
  SELECT p.* FROM present p LEFT JOIN present q ON q.driverId = p.driverId AND q.k = p.k - 1
  WHERE q.driverId IS NULL OR q.forename IS DISTINCT FROM p.forename OR q.surname IS DISTINCT FROM p.surname
        OR q.dob IS DISTINCT FROM p.dob)
SELECT s.driverId AS driver_id, s.forename, s.surname, s.dob, s.k::INTEGER AS valid_from,
       (SELECT min(t.k) FROM states t WHERE t.driverId = s.driverId AND t.k > s.k
          AND (t.change_type <> 'upsert' OR t.forename IS DISTINCT FROM s.forename
               OR t.surname IS DISTINCT FROM s.surname OR t.dob IS DISTINCT FROM s.dob))::INTEGER AS valid_to
FROM starts s
"""

DRIVER_HISTORY_VERSIONS_SQL = f"""
WITH {STATES_SQL},
pairs AS (
  SELECT v.version AS k, v.change_date, d.driverId,
         EXISTS (SELECT 1 FROM present p WHERE p.k = v.version AND p.driverId = d.driverId) AS now_in,
         EXISTS (SELECT 1 FROM present p WHERE p.k = v.version - 1 AND p.driverId = d.driverId) AS was_in,
         EXISTS (SELECT 1 FROM present p JOIN present q ON q.driverId = p.driverId AND q.k = p.k - 1
                 WHERE p.k = v.version AND p.driverId = d.driverId
                   AND (q.forename IS DISTINCT FROM p.forename OR q.surname IS DISTINCT FROM p.surname
                        OR q.dob IS DISTINCT FROM p.dob)) AS changed
  FROM v CROSS JOIN (SELECT DISTINCT driverId FROM driver_updates) d)
SELECT k::INTEGER AS version, change_date,
       count(*) FILTER (WHERE now_in AND NOT was_in)::BIGINT AS inserted,
       count(*) FILTER (WHERE now_in AND was_in AND changed)::BIGINT AS updated,
       count(*) FILTER (WHERE was_in AND NOT now_in)::BIGINT AS deleted
FROM pairs GROUP BY k, change_date
"""

DRIVERS_AS_OF_VERSION_SQL = f"""
WITH {STATES_SQL}
SELECT driverId AS driver_id, forename, surname, dob FROM present WHERE k = 3
"""

DRIVERS_AS_OF_TIME_SQL = f"""
WITH {STATES_SQL}
SELECT driverId AS driver_id, forename, surname, dob FROM present
WHERE k = (SELECT max(version) FROM v WHERE change_date <= DATE '2021-03-09')
"""

DRIVERS_RESTORE_MISSING_SQL = f"""
WITH {STATES_SQL}
SELECT driverId AS driver_id, forename, surname, dob, false AS restored FROM present WHERE k = (SELECT n FROM last_k)
UNION ALL
SELECT driverId, forename, surname, dob, true FROM present p WHERE k = 3
  AND NOT EXISTS (SELECT 1 FROM present q WHERE q.k = (SELECT n FROM last_k) AND q.driverId = p.driverId)
"""

DRIVER_HISTORY_EXPIRE_SQL = f"""
WITH h AS ({DRIVER_HISTORY_SQL}),
v2 AS (SELECT change_date, row_number() OVER (ORDER BY change_date) AS version
       FROM (SELECT DISTINCT change_date FROM driver_updates))
SELECT h.* FROM h LEFT JOIN v2 ON v2.version = h.valid_to
WHERE h.valid_to IS NULL OR v2.change_date >= (SELECT max(change_date) FROM v2) - INTERVAL 7 DAY
"""

DRIVER_UPDATES_PARTIAL_MERGE_SQL = f"""
WITH {STATES_SQL},
final AS (SELECT * FROM present WHERE k = (SELECT n FROM last_k)),
created AS (
  SELECT f.driverId, (SELECT max(p.k) FROM present p WHERE p.driverId = f.driverId
                        AND NOT EXISTS (SELECT 1 FROM present q WHERE q.driverId = p.driverId AND q.k = p.k - 1)) AS ck
  FROM final f)
SELECT f.driverId AS driver_id, f.forename, f.surname, f.dob, vc.change_date AS created_date,
       (SELECT max(x.change_date) FROM wv x WHERE x.driverId = f.driverId AND x.change_type = 'upsert'
          AND x.version > c.ck) AS updated_date
FROM final f JOIN created c ON c.driverId = f.driverId JOIN v vc ON vc.version = c.ck
"""

DRIVER_INSERT_MISSING_SQL = f"""
WITH {STATES_SQL}
SELECT driverId AS driver_id, forename, surname, dob, change_date AS created_date FROM (
  SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY version) AS rn FROM wv WHERE change_type = 'upsert')
WHERE rn = 1
"""

DRIVER_UPDATE_LOG_SQL = """
WITH v AS (SELECT change_date, row_number() OVER (ORDER BY change_date) AS version
           FROM (SELECT DISTINCT change_date FROM driver_updates))
SELECT driverId AS driver_id, change_type, change_date, updated_at, version::INTEGER AS version
FROM driver_updates JOIN v USING (change_date)
"""
