-- needs: valid
SELECT segment_id, taxi_id, prev_segment_id, date_diff('second', start_ts, prev_end_ts) AS overlap_s
FROM (
  SELECT *, lag(segment_id) OVER w AS prev_segment_id, lag(end_ts) OVER w AS prev_end_ts
  FROM valid WINDOW w AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id)
) WHERE start_ts < prev_end_ts
