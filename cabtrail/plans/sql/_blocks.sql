-- Shared building blocks of the reference SQL; each is one CTE body.

-- block: valid
SELECT * EXCLUDE (copy_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY received_at) AS copy_rank
  FROM gps_segments
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
    AND isfinite(start_lat) AND isfinite(start_lon) AND isfinite(end_lat) AND isfinite(end_lon)
) WHERE copy_rank = 1

-- block: seg
SELECT *,
  6371.009 * sqrt(pow((start_lat - end_lat) * (pi() / 180), 2)
    + pow(cos((start_lat + end_lat) * (pi() / 180) / 2) * (start_lon - end_lon) * (pi() / 180), 2)) AS distance_km,
  date_diff('second', start_ts, end_ts) / 3600.0 AS duration_h,
  coalesce(end_status <> 'E', true) AS is_full,
  CASE WHEN end_lon - start_lon = 0 THEN false
       ELSE abs((end_lon - start_lon) * (37.62131 - start_lat) - (end_lat - start_lat) * (-122.37896 - start_lon))
            / sqrt((end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat))
            <= 1.0 / 111 END AS near_line,
  sqrt(pow((-122.37896 - start_lon) - t_seg * (end_lon - start_lon), 2)
     + pow((37.62131 - start_lat) - t_seg * (end_lat - start_lat), 2)) <= 1.0 / 111 AS near_segment
FROM (
  SELECT *,
    CASE WHEN (end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat) = 0 THEN 0.0
         ELSE greatest(0.0, least(1.0,
           ((-122.37896 - start_lon) * (end_lon - start_lon) + (37.62131 - start_lat) * (end_lat - start_lat))
           / ((end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat)))) END AS t_seg
  FROM valid
)

-- block: metrics
SELECT *,
  CASE WHEN duration_h = 0 THEN NULL ELSE distance_km / duration_h END AS speed_kmh,
  CASE WHEN duration_h = 0 THEN distance_km > 0 ELSE distance_km / duration_h > 200 END AS too_fast,
  near_line AS near_airport
FROM seg

-- block: starts
SELECT *,
  CASE WHEN lag(is_full) OVER w IS NULL OR lag(is_full) OVER w <> is_full
         OR lag(end_lat) OVER w <> start_lat OR lag(end_lon) OVER w <> start_lon THEN 1 ELSE 0 END AS trip_start
FROM metrics
WINDOW w AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id)

-- block: numbered
SELECT *, sum(trip_start) OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
FROM starts

-- block: labelled
SELECT *, row_number() OVER (PARTITION BY taxi_id, trip_no ORDER BY start_ts, end_ts, segment_id) AS seq
FROM numbered

-- block: trip_rows
SELECT taxi_id, trip_no, bool_or(is_full) AS is_full,
  arg_min(start_ts, seq) AS start_ts, arg_max(end_ts, seq) AS end_ts,
  arg_min(start_lat, seq) AS start_lat, arg_min(start_lon, seq) AS start_lon,
  arg_max(end_lat, seq) AS end_lat, arg_max(end_lon, seq) AS end_lon,
  sum(duration_h) AS duration_h, sum(distance_km) AS path_km, count(*) AS segment_count,
  bool_and(too_fast) AS too_fast, bool_or(near_airport) AS near_airport,
  bool_or(too_fast) AS any_too_fast, bool_or(near_segment) AS near_segment_any
FROM labelled GROUP BY taxi_id, trip_no

-- block: trips
SELECT *,
  6371.009 * sqrt(pow((start_lat - end_lat) * (pi() / 180), 2)
    + pow(cos((start_lat + end_lat) * (pi() / 180) / 2) * (start_lon - end_lon) * (pi() / 180), 2)) AS distance_km
FROM trip_rows

-- block: occupied
SELECT * FROM trips WHERE is_full

-- block: airport
SELECT *, 3.25 + 1.79 * distance_km AS fare FROM trips WHERE is_full AND near_airport AND NOT too_fast

-- block: moving
SELECT *, CAST(start_ts AS DATE) AS service_date FROM airport WHERE distance_km > 0

-- block: daily
SELECT service_date, sum(fare) AS revenue, count(*) AS trip_count FROM moving GROUP BY service_date

-- block: seg_parts
SELECT file_name, line_no, line, string_split(line, ',') AS p FROM segment_lines

-- block: seg_parsed
SELECT file_name, line_no, line,
  CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS INTEGER) END AS taxi_id,
  CASE WHEN regexp_full_match(replace(p[2], '''', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(replace(p[2], '''', '') AS TIMESTAMP) END AS start_ts,
  CASE WHEN regexp_full_match(trim(p[3]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS start_lat,
  CASE WHEN regexp_full_match(trim(p[4]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[4]) AS DOUBLE) END AS start_lon,
  CASE WHEN regexp_full_match(replace(p[6], '''', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(replace(p[6], '''', '') AS TIMESTAMP) END AS end_ts,
  CASE WHEN regexp_full_match(trim(p[7]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[7]) AS DOUBLE) END AS end_lat,
  CASE WHEN regexp_full_match(trim(p[8]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[8]) AS DOUBLE) END AS end_lon,
  CASE WHEN length(p[9]) >= 2 THEN substr(p[9], 2, 1) END AS end_status,
  len(p) AS n_fields
FROM seg_parts

-- block: seg_checked
SELECT *, coalesce(n_fields >= 9 AND taxi_id IS NOT NULL AND start_ts IS NOT NULL AND start_lat IS NOT NULL
  AND start_lon IS NOT NULL AND end_ts IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL
  AND end_status IS NOT NULL, false) AS is_valid
FROM seg_parsed

-- block: line_seg
SELECT *,
  6371.009 * sqrt(pow((start_lat - end_lat) * (pi() / 180), 2)
    + pow(cos((start_lat + end_lat) * (pi() / 180) / 2) * (start_lon - end_lon) * (pi() / 180), 2)) AS distance_km,
  date_diff('second', start_ts, end_ts) / 3600.0 AS duration_h,
  end_status <> 'E' AS is_full,
  CASE WHEN end_lon - start_lon = 0 THEN false
       ELSE abs((end_lon - start_lon) * (37.62131 - start_lat) - (end_lat - start_lat) * (-122.37896 - start_lon))
            / sqrt((end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat))
            <= 1.0 / 111 END AS near_line,
  sqrt(pow((-122.37896 - start_lon) - t_seg * (end_lon - start_lon), 2)
     + pow((37.62131 - start_lat) - t_seg * (end_lat - start_lat), 2)) <= 1.0 / 111 AS near_segment
FROM (
  SELECT *,
    CASE WHEN (end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat) = 0 THEN 0.0
         ELSE greatest(0.0, least(1.0,
           ((-122.37896 - start_lon) * (end_lon - start_lon) + (37.62131 - start_lat) * (end_lat - start_lat))
           / ((end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat)))) END AS t_seg
  FROM seg_checked WHERE is_valid
)

-- block: line_metrics
SELECT *,
  CASE WHEN duration_h = 0 THEN distance_km > 0 ELSE distance_km / duration_h > 200 END AS too_fast
FROM line_seg

-- block: line_labelled
SELECT *, row_number() OVER (PARTITION BY taxi_id, trip_no ORDER BY start_ts, end_ts, start_lat, start_lon, end_lat, end_lon, end_status, file_name, line_no) AS seq
FROM (
  SELECT *, sum(trip_start) OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_lat, start_lon, end_lat, end_lon, end_status, file_name, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM (
    SELECT *,
      CASE WHEN lag(is_full) OVER w IS NULL OR lag(is_full) OVER w <> is_full
             OR lag(end_lat) OVER w <> start_lat OR lag(end_lon) OVER w <> start_lon THEN 1 ELSE 0 END AS trip_start
    FROM line_metrics
    WINDOW w AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_lat, start_lon, end_lat, end_lon, end_status, file_name, line_no)
  )
)

-- block: line_trips
SELECT *,
  6371.009 * sqrt(pow((start_lat - end_lat) * (pi() / 180), 2)
    + pow(cos((start_lat + end_lat) * (pi() / 180) / 2) * (start_lon - end_lon) * (pi() / 180), 2)) AS distance_km
FROM (
  SELECT taxi_id, trip_no, bool_or(is_full) AS is_full,
    arg_min(start_ts, seq) AS start_ts, arg_min(start_lat, seq) AS start_lat, arg_min(start_lon, seq) AS start_lon,
    arg_max(end_lat, seq) AS end_lat, arg_max(end_lon, seq) AS end_lon,
    sum(duration_h) AS duration_h, sum(distance_km) AS path_km,
    bool_and(too_fast) AS too_fast, bool_or(near_line) AS near_airport,
    bool_or(too_fast) AS any_too_fast, bool_or(near_segment) AS near_segment_any
  FROM line_labelled GROUP BY taxi_id, trip_no
)

-- block: trip_parts
SELECT file_name, line_no, line, string_split(line, ',') AS p FROM trip_lines

-- block: trip_parsed
SELECT file_name, line_no, line,
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS taxi_id,
  CASE WHEN regexp_full_match(trim(p[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[2]) AS DOUBLE) END AS duration_h,
  CASE WHEN regexp_full_match(trim(p[3]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS start_lat,
  CASE WHEN regexp_full_match(trim(p[4]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[4]) AS DOUBLE) END AS start_lon,
  CASE WHEN regexp_full_match(trim(p[5]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[5]) AS DOUBLE) END AS end_lat,
  CASE WHEN regexp_full_match(trim(p[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[6]) AS DOUBLE) END AS end_lon,
  coalesce(lower(p[7]) = 'true', false) AS is_full,
  coalesce(lower(p[8]) = 'true', false) AS too_fast,
  coalesce(lower(p[9]) = 'true', false) AS near_airport,
  CASE WHEN regexp_full_match(p[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(p[10] AS TIMESTAMP) END AS start_ts,
  len(p) AS n_fields,
  len(list_filter(string_split(file_name, '/'), lambda x: starts_with(x, '_') OR starts_with(x, '.'))) > 0 AS is_hidden
FROM trip_parts

-- block: trip_checked
SELECT *, coalesce(n_fields >= 10 AND taxi_id IS NOT NULL AND duration_h IS NOT NULL AND start_lat IS NOT NULL
  AND start_lon IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL AND start_ts IS NOT NULL, false) AS is_valid,
  6371.009 * sqrt(pow((start_lat - end_lat) * (pi() / 180), 2)
    + pow(cos((start_lat + end_lat) * (pi() / 180) / 2) * (start_lon - end_lon) * (pi() / 180), 2)) AS distance_km
FROM trip_parsed

-- block: stored
SELECT * FROM trip_checked WHERE is_valid AND NOT is_hidden

-- block: stored_airport
SELECT *, 3.25 + 1.79 * distance_km AS fare FROM stored WHERE is_full AND near_airport AND NOT too_fast
