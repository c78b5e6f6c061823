SELECT driverId AS driver_id, NULLIF(driverRef, '\N') AS driver_ref, number, NULLIF(code, '\N') AS code,
       NULLIF(name.forename, '\N') || ' ' || NULLIF(name.surname, '\N') AS name, dob,
       NULLIF(nationality, '\N') AS nationality, file_date
FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
