-- needs: labelled
SELECT p.poi_id, p.name, count(v.trip_no) AS trips, count(DISTINCT v.taxi_id) AS taxis
FROM poi_sites p LEFT JOIN (
  SELECT DISTINCT taxi_id, trip_no, poi_id FROM (
    SELECT *, CASE WHEN dx * dx + dy * dy = 0 THEN 0.0
                   ELSE greatest(0.0, least(1.0, (px * dx + py * dy) / (dx * dx + dy * dy))) END AS t
    FROM (
      SELECT l.taxi_id, l.trip_no, s.poi_id, s.radius_deg,
             s.lon - l.start_lon AS px, s.lat - l.start_lat AS py,
             l.end_lon - l.start_lon AS dx, l.end_lat - l.start_lat AS dy
      FROM labelled l CROSS JOIN poi_sites s WHERE l.is_full
    )
  ) WHERE sqrt(pow(px - t * dx, 2) + pow(py - t * dy, 2)) <= radius_deg
) v ON v.poi_id = p.poi_id
GROUP BY p.poi_id, p.name
