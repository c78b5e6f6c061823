"""Reference SQL (DuckDB dialect) stating what each job returns, over the raw feed tables.

Each `<job>.sql` file reads the raw feeds registered as tables under their feed
names and may use the shared fragments below as `{FRAGMENT}` placeholders. The
fragments spell out, in plain SQL, the cleaning and version rules the Spark
jobs implement: escaped nulls to NULL, one result per (race, driver) within a
delivery, the latest delivery per key, and dimension snapshots current at each
delivery. Tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent

# The latest results delivery.
LAST_RESULTS = "lr AS (SELECT max(file_date) AS d FROM results)"

# Usable results rows, cleaned, one row per (race, driver) in each delivery: the lowest id.
RESULTS_DEDUP = r"""
res_clean AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position,
         NULLIF(positionText, '\N') AS position_text, positionOrder AS position_order, points, laps,
         NULLIF(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap, rank,
         NULLIF(fastestLapTime, '\N') AS fastest_lap_time,
         CASE WHEN regexp_matches(trim(fastestLapSpeed), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) END AS fastest_lap_speed,
         statusId AS status_id, file_date
  FROM results
  WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL),
res_dedup AS (
  SELECT * FROM res_clean
  QUALIFY row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY result_id) = 1)"""

# The stored results table after the latest results delivery.
RESULTS_STATE = """
res_state AS (
  SELECT * FROM res_dedup WHERE file_date <= (SELECT d FROM lr)
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1)"""

# Snapshot dates current at each results delivery.
SNAPSHOT_MAP = """
rd AS (SELECT DISTINCT file_date AS e FROM res_dedup WHERE file_date <= (SELECT d FROM lr)),
snap AS (
  SELECT e,
    (SELECT max(file_date) FROM races WHERE file_date <= e) AS races_d,
    (SELECT max(file_date) FROM circuits WHERE file_date <= e) AS circuits_d,
    (SELECT max(file_date) FROM drivers WHERE file_date <= e) AS drivers_d,
    (SELECT max(file_date) FROM constructors WHERE file_date <= e) AS constructors_d
  FROM rd)"""

# Each delivery's results joined to the races, drivers and constructors current then.
STAGED = r"""
staged AS (
  SELECT r.*, ra.year AS race_year, NULLIF(ra.name, '\N') AS race_name, ra.circuitId AS circuit_id,
         ra.date AS race_day,
         CASE WHEN regexp_matches(ra.time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
              THEN CAST(ra.date AS TIMESTAMP) + CAST(ra.time AS INTERVAL) END AS race_date,
         NULLIF(dr.name.forename, '\N') || ' ' || NULLIF(dr.name.surname, '\N') AS driver_name,
         dr.number AS driver_number, NULLIF(dr.nationality, '\N') AS driver_nationality,
         NULLIF(co.name, '\N') AS team, s.circuits_d
  FROM res_dedup r
  JOIN snap s ON r.file_date = s.e
  JOIN races ra ON ra.raceId = r.race_id AND ra.file_date = s.races_d
  JOIN drivers dr ON dr.driverId = r.driver_id AND dr.file_date = s.drivers_d
  JOIN constructors co ON co.constructorId = r.constructor_id AND co.file_date = s.constructors_d)"""

# The presentation race_results table after the latest results delivery.
RACE_RESULTS = r"""
staged_c AS (
  SELECT st.*, NULLIF(ci.location, '\N') AS circuit_location
  FROM staged st JOIN circuits ci ON ci.circuitId = st.circuit_id AND ci.file_date = st.circuits_d),
race_results AS (
  SELECT * FROM staged_c
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1)"""

# Scored top-ten finishes after the latest results delivery: per (driver, race) the
# staged events after the last removal; the first gives the inserted attributes,
# the last the current scores.
SCORED = """
ev AS (
  SELECT driver_id, race_id, file_date, TRUE AS stage, race_year, team, driver_name, position,
         CAST(trunc(points) AS INTEGER) AS ipoints, 11 - position AS calculated_points
  FROM staged WHERE position BETWEEN 1 AND 10
  UNION ALL
  SELECT driver_id, race_id, file_date, FALSE, NULL, NULL, NULL, NULL, NULL, NULL
  FROM res_dedup WHERE file_date <= (SELECT d FROM lr) AND (position IS NULL OR position > 10)),
ev2 AS (
  SELECT *, max(CASE WHEN NOT stage THEN file_date END)
              OVER (PARTITION BY driver_id, race_id) AS last_removed FROM ev),
alive AS (SELECT * FROM ev2 WHERE stage AND (last_removed IS NULL OR file_date > last_removed)),
crr AS (
  SELECT arg_min({'y': race_year, 't': team, 'n': driver_name}, file_date) AS ins,
         arg_max({'p': position, 'pt': ipoints, 'c': calculated_points}, file_date) AS cur,
         count(*) AS n, driver_id, race_id
  FROM alive GROUP BY driver_id, race_id),
scored AS (
  SELECT ins.y AS race_year, ins.t AS team, driver_id, ins.n AS driver_name, race_id,
         cur.p AS position, cur.pt AS points, cur.c AS calculated_points, n > 1 AS updated
  FROM crr)"""

# Chains of fragments the job SQL starts from.
RESULTS_BASE = ",\n".join([LAST_RESULTS, RESULTS_DEDUP, RESULTS_STATE])
PRESENTATION_BASE = ",\n".join([LAST_RESULTS, RESULTS_DEDUP, SNAPSHOT_MAP, STAGED, RACE_RESULTS])
SCORED_BASE = ",\n".join([LAST_RESULTS, RESULTS_DEDUP, SNAPSHOT_MAP, STAGED, SCORED])

FRAGMENTS = {
    "SCORED_FRAGMENT": SCORED.strip(),
    "RESULTS_BASE": RESULTS_BASE,
    "PRESENTATION_BASE": PRESENTATION_BASE,
    "SCORED_BASE": SCORED_BASE,
}


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of a job, with fragments filled in."""
    text = (_DIR / f"{name}.sql").read_text()
    for k, v in FRAGMENTS.items():
        text = text.replace("{" + k + "}", v)
    return text
