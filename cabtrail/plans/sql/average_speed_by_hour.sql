-- needs: metrics
SELECT CAST(hour(start_ts) AS INTEGER) AS hour_of_day, count(*) AS segment_count,
       sum(distance_km) / sum(duration_h) AS mean_speed_kmh
FROM metrics WHERE is_full AND duration_h > 0 AND NOT too_fast GROUP BY 1
