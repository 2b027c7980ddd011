-- needs: line_trips
SELECT CAST(start_ts AS DATE) AS service_date, sum(3.25 + 1.79 * distance_km) AS revenue, count(*) AS trip_count
FROM line_trips WHERE is_full AND near_airport AND NOT too_fast AND distance_km > 0 GROUP BY 1
