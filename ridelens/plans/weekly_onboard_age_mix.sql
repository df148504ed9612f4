-- Weekly rostered rides by onboarding age.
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
SELECT CAST(date_trunc('week', a.activity_date) AS DATE) AS weekly,
       CASE WHEN (a.activity_date - CAST(d.driver_onboard_date AS DATE)) <= 10 THEN 'onboarded in 10 days' WHEN (a.activity_date - CAST(d.driver_onboard_date AS DATE)) <= 20 THEN 'onboarded in 10 - 20 days'
            WHEN (a.activity_date - CAST(d.driver_onboard_date AS DATE)) <= 30 THEN 'onboarded in 20 - 30 days' WHEN (a.activity_date - CAST(d.driver_onboard_date AS DATE)) <= 40 THEN 'onboarded in 30 - 40 days'
            WHEN (a.activity_date - CAST(d.driver_onboard_date AS DATE)) > 40 THEN 'onboarded more than 41 days ago' ELSE 'Unknown' END AS onboard_case,
       CAST(count(DISTINCT a.ride_id) AS BIGINT) AS rides, CAST(count(DISTINCT a.driver_id) AS BIGINT) AS drivers, CAST(round(sum(CAST(a.ride_cost AS DECIMAL(20,10))), 6) AS DOUBLE) AS total_cost
FROM act a JOIN drivers d ON a.driver_id = d.driver_id GROUP BY 1, 2
