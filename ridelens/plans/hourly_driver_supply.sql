-- Distinct drivers accepting rides, and their rides, by ISO weekday and hour of the latest acceptance.
WITH acc AS (
  SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events
  WHERE event = 'accepted_at' AND "timestamp" IS NOT NULL GROUP BY ride_id
),
pairs AS (SELECT DISTINCT driver_id, ride_id FROM rides WHERE driver_id IS NOT NULL),
per AS (
  SELECT CAST(isodow(a.accepted_at) AS INTEGER) AS weekday, CAST(hour(a.accepted_at) AS INTEGER) AS hour, p.driver_id,
         count(DISTINCT p.ride_id) AS rides
  FROM pairs p JOIN acc a ON p.ride_id = a.ride_id GROUP BY 1, 2, 3
)
SELECT weekday, hour, CAST(count(*) AS BIGINT) AS active_drivers, CAST(sum(rides) AS BIGINT) AS driver_rides,
       avg(rides) AS rides_per_driver
FROM per GROUP BY 1, 2
