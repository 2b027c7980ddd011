-- needs: labelled
SELECT segment_id, taxi_id, trip_no, seq, is_full FROM labelled
