WITH d AS (SELECT DISTINCT file_date FROM constructors),
n AS (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS nxt FROM d),
o AS (SELECT c.constructorId AS constructor_id, n.nxt AS file_date, c.name AS old_name,
             c.nationality AS old_nationality
      FROM constructors c JOIN n ON n.file_date = c.file_date WHERE n.nxt IS NOT NULL),
w AS (SELECT constructorId AS constructor_id, file_date, name AS new_name, nationality AS new_nationality
      FROM constructors WHERE file_date > (SELECT min(file_date) FROM constructors)),
j AS (SELECT coalesce(o.constructor_id, w.constructor_id) AS constructor_id,
             coalesce(o.file_date, w.file_date) AS file_date,
             CASE WHEN o.constructor_id IS NULL THEN 'added' WHEN w.constructor_id IS NULL THEN 'removed'
                  WHEN o.old_name IS DISTINCT FROM w.new_name
                       OR o.old_nationality IS DISTINCT FROM w.new_nationality THEN 'changed' END AS change,
             o.old_name, w.new_name, o.old_nationality, w.new_nationality
      FROM o FULL OUTER JOIN w ON o.constructor_id = w.constructor_id AND o.file_date = w.file_date)
SELECT * FROM j WHERE change IS NOT NULL
