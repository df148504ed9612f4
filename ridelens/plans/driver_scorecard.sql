-- One row per roster driver: activity, cohort, revenue, band, idle days.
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
  SELECT d.driver_id, CAST(d.driver_onboard_date AS DATE) AS o, min(a.activity_date) AS f, max(a.activity_date) AS l,
         count(DISTINCT a.activity_date) AS ad, CAST(round(sum(CAST(a.ride_cost AS DECIMAL(20,10))), 6) AS DOUBLE) AS revenue
  FROM drivers d LEFT JOIN act a ON a.driver_id = d.driver_id GROUP BY 1, 2
)
SELECT driver_id, f AS first_active_date, l AS last_active_date, CAST(ad AS BIGINT) AS active_days, CASE WHEN ad <= 7 THEN 'less or equal to 7 active days' WHEN ad <= 15 THEN 'between 7 - 15 active days'
            WHEN ad <= 25 THEN 'between 16 - 25 active days' WHEN ad <= 35 THEN 'between 26 - 35 active days'
            ELSE 'more than 35 days active' END AS active_days_cohort,
       revenue, CASE WHEN (e.log_end - o) > 0 THEN least(80, CAST(floor(((e.log_end - o) - 1) / 10) * 10 AS BIGINT)) END AS days_eligible, CAST(e.log_end - l AS BIGINT) AS days_idle
FROM per, logend e
