-- Requests by weekday and hour of request.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
)
SELECT CAST(isodow(requested_at) AS INTEGER) AS weekday, CAST(hour(requested_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(accepted_at) AS BIGINT) AS accepted
FROM wide WHERE requested_at IS NOT NULL AND ride_id IN (SELECT ride_id FROM rides) GROUP BY 1, 2
