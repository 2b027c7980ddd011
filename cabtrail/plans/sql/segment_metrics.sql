-- needs: metrics
SELECT segment_id, taxi_id, distance_km, duration_h, speed_kmh, is_full, too_fast, near_airport FROM metrics
