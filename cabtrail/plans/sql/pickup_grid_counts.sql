-- needs: occupied
SELECT CAST(floor(start_lat * 100) AS BIGINT) AS cell_lat, CAST(floor(start_lon * 100) AS BIGINT) AS cell_lon,
       count(*) AS trip_count, sum(3.25 + 1.79 * distance_km) AS revenue, avg(distance_km) AS mean_distance_km
FROM occupied GROUP BY 1, 2
