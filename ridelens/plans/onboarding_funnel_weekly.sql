-- Per onboarding week: onboarded, activated within 7 days, ever, never.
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
, per AS (
  SELECT d.driver_id, CAST(date_trunc('week', CAST(d.driver_onboard_date AS DATE)) AS DATE) AS cohort_week,
         bool_or(a.activity_date - CAST(d.driver_onboard_date AS DATE) BETWEEN 0 AND 6) AS w7,
         bool_or(a.activity_date >= CAST(d.driver_onboard_date AS DATE)) AS ever
  FROM drivers d LEFT JOIN act a ON a.driver_id = d.driver_id GROUP BY 1, 2
)
SELECT cohort_week, CAST(count(*) AS BIGINT) AS onboarded, CAST(count(*) FILTER (WHERE w7) AS BIGINT) AS activated_7d,
       CAST(count(*) FILTER (WHERE ever) AS BIGINT) AS activated, CAST(count(*) - count(*) FILTER (WHERE ever) AS BIGINT) AS never_active
FROM per GROUP BY 1
