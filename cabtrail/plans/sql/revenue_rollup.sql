-- needs: moving
SELECT service_date, pickup_hour, coalesce(sum(fare), 0.0) AS revenue, count(fare) AS trip_count
FROM (SELECT service_date, CAST(hour(start_ts) AS INTEGER) AS pickup_hour, fare FROM moving)
GROUP BY ROLLUP (service_date, pickup_hour)
