-- needs: airport
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, taxi_id) AS INTEGER) AS rank, taxi_id, revenue, trip_count
FROM (SELECT taxi_id, sum(fare) AS revenue, count(*) AS trip_count FROM airport GROUP BY taxi_id)
QUALIFY rank <= 10
