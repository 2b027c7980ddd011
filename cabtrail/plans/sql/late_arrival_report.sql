SELECT CAST(end_ts AS DATE) AS end_date, count(*) AS deliveries,
       count(*) FILTER (WHERE date_diff('second', end_ts, received_at) > 3600) AS late_deliveries,
       count(*) - count(DISTINCT segment_id) AS redeliveries,
       max(date_diff('second', end_ts, received_at)) / 3600.0 AS max_lateness_h
FROM gps_segments GROUP BY 1
