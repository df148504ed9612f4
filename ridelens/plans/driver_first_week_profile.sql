-- Per onboarded driver: first seven days of activity.
WITH priced AS (
  SELECT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time,
         CASE WHEN s < 5 THEN 5.0 WHEN s > 400 THEN 400.0 ELSE s END AS ride_cost,
         CASE WHEN b < 5 THEN 5.0 WHEN b > 400 THEN 400.0 ELSE b END AS base_cost
  FROM (SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS s, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) AS b FROM rides) r
),
acc AS (SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id),
act AS (
  SELECT DISTINCT p.driver_id, p.ride_id, p.ride_distance, p.ride_duration, p.ride_prime_time, p.ride_cost,
         CAST(a.accepted_at AS DATE) AS activity_date
  FROM priced p LEFT JOIN acc a ON p.ride_id = a.ride_id
),
logend AS (SELECT max(CAST("timestamp" AS DATE)) AS log_end FROM ride_events WHERE event = 'accepted_at')
, fw AS (
  SELECT a.* FROM act a JOIN drivers d ON a.driver_id = d.driver_id
  WHERE a.activity_date - CAST(d.driver_onboard_date AS DATE) BETWEEN 0 AND 6
)
SELECT d.driver_id, CAST(count(DISTINCT f.ride_id) AS BIGINT) AS rides, CAST(count(DISTINCT f.activity_date) AS BIGINT) AS active_days,
       CAST(round(sum(CAST(f.ride_cost AS DECIMAL(20,10))), 6) AS DOUBLE) AS revenue, CAST(least(e.log_end - CAST(d.driver_onboard_date AS DATE) + 1, 7) AS BIGINT) AS observable_days
FROM drivers d LEFT JOIN fw f ON f.driver_id = d.driver_id, logend e WHERE d.driver_onboard_date IS NOT NULL
GROUP BY d.driver_id, d.driver_onboard_date, e.log_end
