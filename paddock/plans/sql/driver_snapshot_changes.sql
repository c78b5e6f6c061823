WITH d AS (SELECT DISTINCT file_date FROM drivers),
n AS (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS nxt FROM d),
o AS (SELECT dr.*, n.nxt FROM drivers dr JOIN n ON n.file_date = dr.file_date WHERE n.nxt IS NOT NULL),
j AS (SELECT w.driverId AS driver_id, w.file_date,
             [{'a': 'number', 'o': CAST(o.number AS VARCHAR), 'n': CAST(w.number AS VARCHAR)},
              {'a': 'code', 'o': o.code, 'n': w.code},
              {'a': 'forename', 'o': o.name.forename, 'n': w.name.forename},
              {'a': 'surname', 'o': o.name.surname, 'n': w.name.surname},
              {'a': 'dob', 'o': strftime(o.dob, '%Y-%m-%d'), 'n': strftime(w.dob, '%Y-%m-%d')},
              {'a': 'nationality', 'o': o.nationality, 'n': w.nationality}] AS attrs
      FROM o JOIN drivers w ON w.driverId = o.driverId AND w.file_date = o.nxt),
u AS (SELECT driver_id, file_date, unnest(attrs) AS x FROM j)
SELECT driver_id, file_date, x.a AS attribute, x.o AS old_value, x.n AS new_value
FROM u WHERE x.o IS DISTINCT FROM x.n
