-- needs: daily
SELECT service_date, revenue, trip_count FROM daily
