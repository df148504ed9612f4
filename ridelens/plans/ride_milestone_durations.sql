-- Seconds per lifecycle stage.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
)
SELECT ride_id, (epoch_us(accepted_at) - epoch_us(requested_at)) / 1000000.0 AS accept_wait_s, (epoch_us(arrived_at) - epoch_us(accepted_at)) / 1000000.0 AS arrival_s,
       (epoch_us(picked_up_at) - epoch_us(arrived_at)) / 1000000.0 AS boarding_s, (epoch_us(dropped_off_at) - epoch_us(picked_up_at)) / 1000000.0 AS trip_s,
       (epoch_us(dropped_off_at) - epoch_us(requested_at)) / 1000000.0 AS total_s
FROM wide
