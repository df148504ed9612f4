-- Cancelled rides by ISO weekday, hour of the latest cancellation and the last milestone reached before it.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at,
         max(CASE WHEN event = 'cancelled_at' THEN "timestamp" END) AS cancelled_at
  FROM ride_events GROUP BY ride_id
),
c AS (SELECT * FROM wide WHERE cancelled_at IS NOT NULL AND ride_id IN (SELECT ride_id FROM rides))
SELECT CAST(isodow(cancelled_at) AS INTEGER) AS weekday, CAST(hour(cancelled_at) AS INTEGER) AS hour,
       CASE WHEN dropped_off_at <= cancelled_at THEN 'dropped_off_at'
            WHEN picked_up_at <= cancelled_at THEN 'picked_up_at'
            WHEN arrived_at <= cancelled_at THEN 'arrived_at'
            WHEN accepted_at <= cancelled_at THEN 'accepted_at'
            WHEN requested_at <= cancelled_at THEN 'requested_at'
            ELSE 'none' END AS stage_reached,
       CAST(count(*) AS BIGINT) AS cancelled_rides
FROM c GROUP BY 1, 2, 3
