-- needs: seg_checked
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE is_valid) AS valid_count,
       count(*) FILTER (WHERE NOT is_valid) AS rejected_count
FROM seg_checked GROUP BY file_name
