-- Monthly activity by roster status of the ride's driver.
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
SELECT CAST(date_trunc('month', a.activity_date) AS DATE) AS month,
       CASE WHEN d.driver_id IS NOT NULL THEN 'onboard_date_available' ELSE 'unknown_onboard_date' END AS onboard_data_flag,
       CAST(count(DISTINCT a.driver_id) AS BIGINT) AS active_drivers, CAST(count(DISTINCT a.ride_id) AS BIGINT) AS total_rides,
       CAST(round(sum(CAST(a.ride_cost AS DECIMAL(20,10))), 6) AS DOUBLE) AS total_cost,
       CAST(count(DISTINCT CASE WHEN a.driver_id IS NOT NULL AND a.activity_date IS NOT NULL THEN a.driver_id || '|' || CAST(a.activity_date AS VARCHAR) END) AS BIGINT) AS driver_days
FROM act a LEFT JOIN drivers d ON a.driver_id = d.driver_id GROUP BY 1, 2
