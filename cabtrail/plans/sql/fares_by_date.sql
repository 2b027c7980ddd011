-- needs: moving
SELECT service_date, fare FROM moving
