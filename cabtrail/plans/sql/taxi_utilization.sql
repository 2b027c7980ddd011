-- needs: metrics
SELECT taxi_id, sum(duration_h) AS on_duty_h,
       coalesce(sum(duration_h) FILTER (WHERE is_full), 0.0) AS occupied_h,
       coalesce(sum(duration_h) FILTER (WHERE is_full), 0.0) / sum(duration_h) AS utilization
FROM metrics WHERE duration_h > 0 AND duration_h <= 1 GROUP BY taxi_id
