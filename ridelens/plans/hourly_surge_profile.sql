-- Surge incidence and revenue by weekday and hour of acceptance.
WITH priced AS (
  SELECT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time,
         CASE WHEN s < 5 THEN 5.0 WHEN s > 400 THEN 400.0 ELSE s END AS ride_cost,
         CASE WHEN b < 5 THEN 5.0 WHEN b > 400 THEN 400.0 ELSE b END AS base_cost
  FROM (SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS s, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) AS b FROM rides) r
),
acc AS (SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id)
, d AS (
  SELECT DISTINCT p.driver_id, p.ride_id, p.ride_distance, p.ride_duration, p.ride_prime_time, p.ride_cost, a.accepted_at
  FROM priced p JOIN acc a ON p.ride_id = a.ride_id WHERE a.accepted_at IS NOT NULL
)
SELECT CAST(isodow(accepted_at) AS INTEGER) AS weekday, CAST(hour(accepted_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS ride_rows,
       CAST(count(*) FILTER (WHERE ride_prime_time > 0) AS BIGINT) AS surged_rows, avg(ride_prime_time) AS mean_surge, CAST(round(sum(CAST(ride_cost AS DECIMAL(20,10))), 6) AS DOUBLE) AS revenue
FROM d GROUP BY 1, 2
