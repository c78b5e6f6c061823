SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, position, NULLIF(q1, '\N') AS q1, NULLIF(q2, '\N') AS q2, NULLIF(q3, '\N') AS q3, file_date
FROM qualifying WHERE raceId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
