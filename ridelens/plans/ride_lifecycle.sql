-- Distinct rides rows with surge fare and latest milestone times.
WITH priced AS (
  SELECT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time,
         CASE WHEN s < 5 THEN 5.0 WHEN s > 400 THEN 400.0 ELSE s END AS ride_cost,
         CASE WHEN b < 5 THEN 5.0 WHEN b > 400 THEN 400.0 ELSE b END AS base_cost
  FROM (SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS s, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) AS b FROM rides) r
),
wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
)
SELECT DISTINCT p.driver_id, p.ride_id, p.ride_distance, p.ride_duration, p.ride_prime_time, p.ride_cost,
       w.requested_at, w.accepted_at, w.arrived_at, w.picked_up_at, w.dropped_off_at
FROM priced p LEFT JOIN wide w ON p.ride_id = w.ride_id
