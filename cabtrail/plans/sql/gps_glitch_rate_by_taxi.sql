-- needs: metrics
SELECT taxi_id, count(*) AS segment_count, count(*) FILTER (WHERE too_fast) AS too_fast_count,
       count(*) FILTER (WHERE end_ts = start_ts) AS zero_duration_count,
       count(*) FILTER (WHERE end_ts < start_ts) AS negative_duration_count,
       count(*) FILTER (WHERE start_lat = end_lat AND start_lon = end_lon) AS stationary_count,
       count(*) FILTER (WHERE too_fast) / count(*) AS glitch_share
FROM metrics GROUP BY taxi_id
