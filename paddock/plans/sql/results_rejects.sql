SELECT *, concat_ws(',', CASE WHEN resultId IS NULL THEN 'resultId' END,
                    CASE WHEN raceId IS NULL THEN 'raceId' END,
                    CASE WHEN driverId IS NULL THEN 'driverId' END) AS reason
FROM results WHERE resultId IS NULL OR raceId IS NULL OR driverId IS NULL
