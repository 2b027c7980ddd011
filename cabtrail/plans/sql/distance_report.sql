SELECT 6371.009 * sqrt(pow((start_lat - end_lat) * (pi() / 180), 2)
         + pow(cos((start_lat + end_lat) * (pi() / 180) / 2) * (start_lon - end_lon) * (pi() / 180), 2)) AS distance_km,
       count(*) AS trip_count
FROM (SELECT TRY_CAST(p[3] AS DOUBLE) AS start_lat, TRY_CAST(p[4] AS DOUBLE) AS start_lon,
             TRY_CAST(p[6] AS DOUBLE) AS end_lat, TRY_CAST(p[7] AS DOUBLE) AS end_lon
      FROM (SELECT string_split(line, ' ') AS p FROM endpoint_lines))
GROUP BY 1
