-- needs: valid
SELECT taxi_id, arg_max(segment_id, (end_ts, segment_id)) AS segment_id, max(end_ts) AS end_ts,
       arg_max(end_lat, (end_ts, segment_id)) AS end_lat, arg_max(end_lon, (end_ts, segment_id)) AS end_lon,
       arg_max(coalesce(end_status <> 'E', true), (end_ts, segment_id)) AS is_full
FROM valid GROUP BY taxi_id
