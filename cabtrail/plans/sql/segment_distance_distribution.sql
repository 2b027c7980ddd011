-- needs: metrics
SELECT round(distance_km, 3) AS distance_km, count(*) AS segment_count FROM metrics GROUP BY 1
