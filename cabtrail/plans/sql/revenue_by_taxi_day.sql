-- needs: moving
SELECT taxi_id, service_date, sum(fare) AS revenue, count(*) AS trip_count FROM moving GROUP BY 1, 2
