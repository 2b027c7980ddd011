-- needs: airport, daily
SELECT total_revenue, daily_sum, zero_distance_trips,
       total_revenue - daily_sum - 3.25 * zero_distance_trips AS gap,
       abs(total_revenue - daily_sum - 3.25 * zero_distance_trips) <= 1e-6 * greatest(1.0, total_revenue) AS balanced
FROM (SELECT coalesce(sum(fare), 0.0) AS total_revenue, count(*) FILTER (WHERE distance_km = 0) AS zero_distance_trips FROM airport),
     (SELECT coalesce(sum(revenue), 0.0) AS daily_sum FROM daily)
