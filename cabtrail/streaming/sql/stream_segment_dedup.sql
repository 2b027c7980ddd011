SELECT DISTINCT segment_id, taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status
FROM gps_segments
