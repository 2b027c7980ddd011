-- needs: trips
SELECT taxi_id, trip_no, is_full, start_ts, end_ts, start_lat, start_lon, end_lat, end_lon,
       duration_h, path_km, distance_km, segment_count, too_fast, near_airport
FROM trips
