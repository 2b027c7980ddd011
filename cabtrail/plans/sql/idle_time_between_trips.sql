-- needs: occupied
SELECT taxi_id, count(*) AS gaps, avg(idle_h) AS mean_idle_h, max(idle_h) AS max_idle_h
FROM (
  SELECT taxi_id, date_diff('second', end_ts, lead(start_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts, trip_no)) / 3600.0 AS idle_h
  FROM occupied
) WHERE idle_h IS NOT NULL GROUP BY taxi_id
