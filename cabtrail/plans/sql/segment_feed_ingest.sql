-- needs: valid
SELECT segment_id, taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status,
       received_at, CAST(start_ts AS DATE) AS service_date
FROM valid
