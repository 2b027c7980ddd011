-- needs: metrics
SELECT segment_id, taxi_id, start_ts, distance_km, duration_h FROM metrics WHERE too_fast
