-- needs: valid
SELECT segment_id, taxi_id, prev_segment_id,
       6371.009 * sqrt(pow((prev_end_lat - start_lat) * (pi() / 180), 2)
         + pow(cos((prev_end_lat + start_lat) * (pi() / 180) / 2) * (prev_end_lon - start_lon) * (pi() / 180), 2)) AS gap_km,
       date_diff('second', prev_end_ts, start_ts) / 3600.0 AS gap_h
FROM (
  SELECT *, lag(segment_id) OVER w AS prev_segment_id, lag(end_lat) OVER w AS prev_end_lat,
         lag(end_lon) OVER w AS prev_end_lon, lag(end_ts) OVER w AS prev_end_ts
  FROM valid WINDOW w AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id)
) WHERE prev_segment_id IS NOT NULL AND (prev_end_lat <> start_lat OR prev_end_lon <> start_lon)
