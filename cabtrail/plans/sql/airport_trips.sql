-- needs: airport
SELECT taxi_id, trip_no, start_ts, distance_km, fare FROM airport
