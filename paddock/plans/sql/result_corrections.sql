WITH {RESULTS_BASE},
p AS (
  SELECT result_id, race_id, file_date, position, points, position_text, status_id,
         lag(file_date) OVER w AS previous_file_date, lag(position) OVER w AS old_position,
         lag(points) OVER w AS old_points, lag(position_text) OVER w AS old_text,
         lag(status_id) OVER w AS old_status
  FROM res_dedup WINDOW w AS (PARTITION BY result_id, race_id ORDER BY file_date))
SELECT result_id, race_id, file_date, previous_file_date, old_position, position AS new_position,
       old_points, points AS new_points
FROM p
WHERE previous_file_date IS NOT NULL
  AND (position IS DISTINCT FROM old_position OR points IS DISTINCT FROM old_points
       OR position_text IS DISTINCT FROM old_text OR status_id IS DISTINCT FROM old_status)
