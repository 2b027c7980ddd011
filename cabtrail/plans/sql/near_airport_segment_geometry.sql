-- needs: seg
SELECT segment_id, near_line, near_segment FROM seg
