-- Expected cumulative revenue per onboarded driver by day offset, by full expansion of calendar dates x drivers.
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
  FROM priced p JOIN acc a ON p.ride_id = a.ride_id
),
cal AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS d FROM ride_events WHERE event = 'accepted_at'),
elig AS (
  SELECT CAST(c.d - CAST(r.driver_onboard_date AS DATE) AS BIGINT) AS days_since_onboard, count(*) AS driver_eligible
  FROM cal c JOIN drivers r ON CAST(r.driver_onboard_date AS DATE) <= c.d
  GROUP BY 1
),
earned AS (
  SELECT CAST(a.activity_date - CAST(r.driver_onboard_date AS DATE) AS BIGINT) AS days_since_onboard,
         count(DISTINCT a.driver_id) AS drivers_active, sum(CAST(a.ride_cost AS DECIMAL(20,10))) AS rev
  FROM act a JOIN drivers r ON a.driver_id = r.driver_id
  WHERE a.activity_date >= CAST(r.driver_onboard_date AS DATE)
  GROUP BY 1
),
curve AS (
  SELECT e.days_since_onboard, e.driver_eligible, coalesce(x.drivers_active, 0) AS drivers_active, x.rev,
         coalesce(CAST(x.rev AS DOUBLE), 0.0) / e.driver_eligible AS revenue_per_driver
  FROM elig e LEFT JOIN earned x ON e.days_since_onboard = x.days_since_onboard
)
SELECT days_since_onboard, CAST(driver_eligible AS BIGINT) AS driver_eligible, CAST(drivers_active AS BIGINT) AS drivers_active,
       CAST(round(coalesce(rev, 0), 6) AS DOUBLE) AS revenue, revenue_per_driver,
       sum(revenue_per_driver) OVER (ORDER BY days_since_onboard ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue_per_driver
FROM curve
