-- Every rides row priced with surge.
WITH priced AS (
  SELECT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time,
         CASE WHEN s < 5 THEN 5.0 WHEN s > 400 THEN 400.0 ELSE s END AS ride_cost,
         CASE WHEN b < 5 THEN 5.0 WHEN b > 400 THEN 400.0 ELSE b END AS base_cost
  FROM (SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS s, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) AS b FROM rides) r
)
SELECT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time, ride_cost FROM priced
