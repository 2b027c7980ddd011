SELECT segment_id, received_at, taxi_id,
       CASE WHEN start_ts IS NULL OR start_lat IS NULL OR start_lon IS NULL THEN 'no_start_fix' ELSE 'bad_coordinate' END AS reason
FROM gps_segments
WHERE NOT coalesce(start_ts IS NOT NULL AND end_ts IS NOT NULL
      AND isfinite(start_lat) AND isfinite(start_lon) AND isfinite(end_lat) AND isfinite(end_lon), false)
