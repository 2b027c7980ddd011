-- needs: stored_airport
SELECT CAST(start_ts AS DATE) AS service_date, sum(fare) AS revenue, count(*) AS trip_count
FROM stored_airport WHERE distance_km > 0 GROUP BY 1
