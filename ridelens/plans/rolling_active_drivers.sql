-- Daily, 7-day and 28-day distinct active drivers over every date.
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
, days AS (SELECT DISTINCT driver_id, activity_date FROM act WHERE driver_id IS NOT NULL AND activity_date IS NOT NULL),
cal AS (SELECT CAST(g AS DATE) AS dt FROM (SELECT min(activity_date) AS lo, max(activity_date) AS hi FROM days) s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) t(g))
SELECT c.dt AS activity_date,
       CAST(count(DISTINCT CASE WHEN y.activity_date = c.dt THEN y.driver_id END) AS BIGINT) AS daily_active,
       CAST(count(DISTINCT CASE WHEN y.activity_date > c.dt - 7 THEN y.driver_id END) AS BIGINT) AS weekly_active,
       CAST(count(DISTINCT y.driver_id) AS BIGINT) AS monthly_active
FROM cal c LEFT JOIN days y ON y.activity_date <= c.dt AND y.activity_date > c.dt - 28 GROUP BY 1
