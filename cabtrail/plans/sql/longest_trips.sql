-- needs: occupied
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, taxi_id, trip_no) AS INTEGER) AS rank,
       taxi_id, trip_no, start_ts, distance_km, path_km, duration_h
FROM occupied QUALIFY rank <= 100
