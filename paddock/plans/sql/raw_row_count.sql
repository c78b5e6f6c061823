SELECT CAST(count(*) AS BIGINT) AS row_count FROM lap_times
