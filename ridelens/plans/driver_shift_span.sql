-- Per driver and date: rides, trip time and shift span.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
)
, pairs AS (SELECT DISTINCT driver_id, ride_id FROM rides WHERE driver_id IS NOT NULL)
SELECT p.driver_id, CAST(w.accepted_at AS DATE) AS activity_date, CAST(count(DISTINCT p.ride_id) AS BIGINT) AS rides,
       sum((epoch_us(w.dropped_off_at) - epoch_us(w.picked_up_at)) / 1000000.0) AS on_trip_s,
       (epoch_us(max(w.dropped_off_at)) - epoch_us(min(w.accepted_at))) / 1000000.0 AS span_s
FROM pairs p JOIN wide w ON p.ride_id = w.ride_id WHERE w.accepted_at IS NOT NULL GROUP BY 1, 2
