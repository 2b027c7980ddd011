-- needs: stored
SELECT file_name, line_no, taxi_id, duration_h, start_lat, start_lon, end_lat, end_lon,
       is_full, too_fast, near_airport, start_ts, distance_km
FROM stored
