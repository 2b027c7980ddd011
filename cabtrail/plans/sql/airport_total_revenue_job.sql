-- needs: stored_airport
SELECT coalesce(sum(fare), 0.0) AS total_revenue, count(*) AS trip_count FROM stored_airport
