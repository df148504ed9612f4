-- Rides whose latest milestones are out of order.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
)
, b AS (
  SELECT *, CASE
    WHEN accepted_at < requested_at THEN 'accepted_at'
    WHEN arrived_at < greatest(requested_at, accepted_at) THEN 'arrived_at'
    WHEN picked_up_at < greatest(requested_at, accepted_at, arrived_at) THEN 'picked_up_at'
    WHEN dropped_off_at < greatest(requested_at, accepted_at, arrived_at, picked_up_at) THEN 'dropped_off_at' END AS first_bad
  FROM wide
)
SELECT ride_id, requested_at, accepted_at, arrived_at, picked_up_at, dropped_off_at, first_bad FROM b WHERE first_bad IS NOT NULL
