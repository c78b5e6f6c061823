SELECT constructorId AS constructor_id, NULLIF(constructorRef, '\N') AS constructor_ref,
       NULLIF(name, '\N') AS name, NULLIF(nationality, '\N') AS nationality, file_date
FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
