-- Drivers, activity and revenue per ten-day observation band.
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
, per AS (
  SELECT d.driver_id, e.log_end - CAST(d.driver_onboard_date AS DATE) AS dd, count(DISTINCT a.activity_date) AS ad,
         sum(CAST(a.ride_cost AS DECIMAL(20,10))) AS rev
  FROM drivers d LEFT JOIN act a ON a.driver_id = d.driver_id, logend e GROUP BY d.driver_id, dd
)
SELECT CASE WHEN dd > 0 THEN least(80, CAST(floor((dd - 1) / 10) * 10 AS BIGINT)) END AS days_eligible, CAST(count(*) AS BIGINT) AS drivers, CAST(count(*) FILTER (WHERE ad > 0) AS BIGINT) AS active_drivers,
       CAST(sum(ad) AS BIGINT) AS active_days, CAST(round(sum(rev), 6) AS DOUBLE) AS total_revenue
FROM per GROUP BY 1
