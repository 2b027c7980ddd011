-- needs: trips
SELECT coalesce(sum(3.25 + 1.79 * path_km), 0.0) AS total_revenue, count(*) AS trip_count
FROM trips WHERE is_full AND near_segment_any AND NOT any_too_fast
