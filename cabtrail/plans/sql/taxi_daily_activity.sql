-- needs: metrics
SELECT taxi_id, CAST(start_ts AS DATE) AS service_date, count(*) AS segment_count,
       sum(distance_km) AS driven_km,
       coalesce(sum(distance_km) FILTER (WHERE is_full), 0.0) AS occupied_km,
       coalesce(sum(duration_h) FILTER (WHERE is_full AND duration_h > 0), 0.0) AS occupied_h,
       count(*) FILTER (WHERE too_fast) AS too_fast_count
FROM metrics GROUP BY 1, 2
