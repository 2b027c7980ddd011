-- needs: occupied
SELECT CAST(floor(start_lat * 100) AS BIGINT) AS from_lat, CAST(floor(start_lon * 100) AS BIGINT) AS from_lon,
       CAST(floor(end_lat * 100) AS BIGINT) AS to_lat, CAST(floor(end_lon * 100) AS BIGINT) AS to_lon,
       count(*) AS trip_count, avg(duration_h) AS mean_duration_h
FROM occupied GROUP BY 1, 2, 3, 4
