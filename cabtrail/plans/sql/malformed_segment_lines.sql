-- needs: seg_checked
SELECT file_name, line_no, line FROM seg_checked WHERE NOT is_valid
