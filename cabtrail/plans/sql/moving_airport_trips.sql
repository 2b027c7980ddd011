-- needs: moving
SELECT taxi_id, trip_no, service_date, distance_km, fare FROM moving
