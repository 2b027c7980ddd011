-- needs: stored_airport
SELECT CAST(start_ts AS DATE) AS service_date, fare FROM stored_airport WHERE distance_km > 0
