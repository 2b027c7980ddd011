-- needs: occupied
SELECT CAST(start_ts AS DATE) AS service_date,
       count(*) FILTER (WHERE sqrt(pow(start_lat - 37.62131, 2) + pow(start_lon + 122.37896, 2)) <= 1.0 / 111) AS pickups,
       count(*) FILTER (WHERE sqrt(pow(end_lat - 37.62131, 2) + pow(end_lon + 122.37896, 2)) <= 1.0 / 111) AS dropoffs,
       count(*) AS trips
FROM occupied GROUP BY 1
