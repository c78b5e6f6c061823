WITH {RESULTS_BASE},
latest AS (SELECT race_id, max(file_date) AS f FROM res_dedup GROUP BY race_id),
overwritten AS (SELECT r.* FROM res_dedup r JOIN latest l ON l.race_id = r.race_id AND l.f = r.file_date),
flagged AS (
  SELECT result_id, race_id, driver_id, file_date,
         EXISTS (SELECT 1 FROM res_state u WHERE u.result_id = v.result_id AND u.race_id = v.race_id AND u.file_date = v.file_date) AS in_upsert,
         EXISTS (SELECT 1 FROM overwritten o WHERE o.result_id = v.result_id AND o.race_id = v.race_id AND o.file_date = v.file_date) AS in_overwrite,
         NOT EXISTS (SELECT 1 FROM overwritten o WHERE o.race_id = v.race_id AND o.driver_id = v.driver_id) AS car_lost
  FROM res_dedup v)
SELECT * FROM flagged WHERE NOT (in_upsert AND in_overwrite)
