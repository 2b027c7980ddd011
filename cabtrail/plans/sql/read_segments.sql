-- needs: seg_checked
SELECT file_name, line_no, taxi_id, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon, end_status
FROM seg_checked WHERE is_valid
