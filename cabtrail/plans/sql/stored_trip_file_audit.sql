-- needs: trip_checked
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid_lines, bool_or(is_hidden) AS ignored,
       arg_max(NOT is_valid AND line <> '', line_no) AS truncated_last
FROM trip_checked GROUP BY file_name
