WITH {RESULTS_BASE},
cr AS (SELECT DISTINCT raceId FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM lr))),
cd AS (SELECT DISTINCT driverId FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= (SELECT d FROM lr))),
cc AS (SELECT DISTINCT constructorId FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors WHERE file_date <= (SELECT d FROM lr))),
f AS (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id,
         r.race_id NOT IN (SELECT raceId FROM cr) AS mr,
         r.driver_id NOT IN (SELECT driverId FROM cd) AS md,
         r.constructor_id IS NULL OR r.constructor_id NOT IN (SELECT constructorId FROM cc) AS mc
  FROM res_state r)
SELECT result_id, race_id, driver_id, constructor_id,
       concat_ws(',', CASE WHEN mr THEN 'race' END, CASE WHEN md THEN 'driver' END,
                 CASE WHEN mc THEN 'constructor' END) AS missing
FROM f WHERE mr OR md OR mc
