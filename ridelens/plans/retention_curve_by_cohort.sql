-- Retention curve per onboarding month, by full expansion.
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
)
, cal AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS dt FROM ride_events WHERE event = 'accepted_at' AND "timestamp" IS NOT NULL),
pairs AS (
  SELECT c.dt, d.driver_id, CAST(date_trunc('month', CAST(d.driver_onboard_date AS DATE)) AS DATE) AS cohort_month,
         c.dt - CAST(d.driver_onboard_date AS DATE) AS off
  FROM cal c JOIN drivers d ON CAST(d.driver_onboard_date AS DATE) <= c.dt
),
days AS (SELECT DISTINCT driver_id, activity_date FROM act)
SELECT p.cohort_month, CAST(p.off AS BIGINT) AS days_since_onboard, CAST(count(DISTINCT p.driver_id) AS BIGINT) AS driver_eligible,
       CAST(count(DISTINCT y.driver_id) AS BIGINT) AS drivers_active
FROM pairs p LEFT JOIN days y ON y.driver_id = p.driver_id AND y.activity_date = p.dt GROUP BY 1, 2
