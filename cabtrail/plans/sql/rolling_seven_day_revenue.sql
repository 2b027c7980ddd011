-- needs: daily
SELECT d.service_date, sum(e.revenue) AS revenue_7d, sum(e.trip_count) AS trips_7d
FROM daily d JOIN daily e ON e.service_date BETWEEN d.service_date - INTERVAL 6 DAY AND d.service_date
GROUP BY d.service_date
