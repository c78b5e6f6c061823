SELECT circuitId AS circuit_id, NULLIF(circuitRef, '\N') AS circuit_ref, NULLIF(name, '\N') AS name,
       NULLIF(location, '\N') AS location, NULLIF(country, '\N') AS country, lat AS latitude,
       lng AS longitude, alt AS altitude, file_date
FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
