-- needs: occupied
SELECT CAST(start_ts AS DATE) AS service_date, count(*) AS trips,
       count(*) FILTER (WHERE CAST(end_ts AS DATE) > CAST(start_ts AS DATE)) AS crossing,
       coalesce(sum(distance_km) FILTER (WHERE CAST(end_ts AS DATE) > CAST(start_ts AS DATE)), 0.0) AS crossing_km
FROM occupied GROUP BY 1
