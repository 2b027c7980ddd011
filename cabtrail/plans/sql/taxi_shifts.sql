-- needs: metrics
SELECT taxi_id, shift_no, min(start_ts) AS shift_start, max(end_ts) AS shift_end,
       count(*) AS segment_count, sum(distance_km) AS driven_km
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no
  FROM (
    SELECT *, CASE WHEN max_end IS NULL OR date_diff('second', max_end, start_ts) > 1800 THEN 1 ELSE 0 END AS opens
    FROM (
      SELECT *, max(end_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_end
      FROM metrics
    )
  )
) GROUP BY taxi_id, shift_no
