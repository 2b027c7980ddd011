SELECT file_name, line_no, TRY_CAST(p[3] AS DOUBLE) AS start_lat, TRY_CAST(p[4] AS DOUBLE) AS start_lon,
       TRY_CAST(p[6] AS DOUBLE) AS end_lat, TRY_CAST(p[7] AS DOUBLE) AS end_lon
FROM (SELECT file_name, line_no, string_split(line, ' ') AS p FROM endpoint_lines)
