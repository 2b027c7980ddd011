-- needs: occupied
SELECT round(distance_km, 1) AS distance_km, count(*) AS trip_count FROM occupied GROUP BY 1
