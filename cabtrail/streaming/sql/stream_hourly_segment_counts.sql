-- needs: seg
SELECT date_trunc('hour', start_ts) AS hour_start, count(*) AS segments,
       count(*) FILTER (WHERE is_full) AS occupied_segments, sum(distance_km) AS distance_km
FROM seg WHERE date_diff('second', start_ts, received_at) <= 7200
GROUP BY 1
