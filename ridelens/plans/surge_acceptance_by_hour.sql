-- Requests and acceptances of surged and unsurged rides by ISO weekday and hour of the latest request.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at
  FROM ride_events GROUP BY ride_id
),
s AS (SELECT ride_id, bool_or(coalesce(ride_prime_time > 0, false)) AS surged FROM rides GROUP BY ride_id),
j AS (SELECT w.*, s.surged FROM wide w JOIN s ON w.ride_id = s.ride_id WHERE w.requested_at IS NOT NULL),
g AS (
  SELECT CAST(isodow(requested_at) AS INTEGER) AS weekday, CAST(hour(requested_at) AS INTEGER) AS hour,
         count(*) AS requests, count(accepted_at) AS accepted,
         count(*) FILTER (WHERE surged) AS surged_requests,
         count(*) FILTER (WHERE surged AND accepted_at IS NOT NULL) AS surged_accepted
  FROM j GROUP BY 1, 2
)
SELECT weekday, hour, CAST(requests AS BIGINT) AS requests, CAST(accepted AS BIGINT) AS accepted,
       CAST(surged_requests AS BIGINT) AS surged_requests, CAST(surged_accepted AS BIGINT) AS surged_accepted,
       accepted / requests::DOUBLE AS acceptance_rate,
       CASE WHEN surged_requests > 0 THEN surged_accepted / surged_requests::DOUBLE END AS surged_acceptance_rate
FROM g
