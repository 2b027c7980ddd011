-- needs: metrics
SELECT date_trunc('hour', start_ts) AS hour_start, count(*) AS segments,
       count(*) FILTER (WHERE is_full) AS occupied_segments,
       count(DISTINCT taxi_id) AS active_taxis,
       count(*) FILTER (WHERE is_full) / count(*) AS occupied_share
FROM metrics GROUP BY 1
