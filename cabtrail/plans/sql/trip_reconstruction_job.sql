-- needs: line_trips
SELECT taxi_id, trip_no, start_ts, duration_h, start_lat, start_lon, end_lat, end_lon, is_full, too_fast, near_airport
FROM line_trips WHERE is_full
