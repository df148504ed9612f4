-- Onboarding-week cohorts active in each later week.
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
, coh AS (
  SELECT CAST(date_trunc('week', CAST(driver_onboard_date AS DATE)) AS DATE) AS cohort_week, count(*) AS cohort_size
  FROM drivers WHERE driver_onboard_date IS NOT NULL GROUP BY 1
),
lastw AS (SELECT CAST(date_trunc('week', max(activity_date)) AS DATE) AS lw FROM act WHERE driver_id IS NOT NULL),
grid AS (SELECT c.cohort_week, c.cohort_size, g.w AS weeks_since FROM coh c, lastw l, generate_series(0, (l.lw - c.cohort_week) // 7) g(w) WHERE c.cohort_week <= l.lw),
aw AS (
  SELECT DISTINCT a.driver_id, CAST(date_trunc('week', a.activity_date) AS DATE) AS wk,
         CAST(date_trunc('week', CAST(d.driver_onboard_date AS DATE)) AS DATE) AS cohort_week
  FROM act a JOIN drivers d ON a.driver_id = d.driver_id WHERE a.activity_date IS NOT NULL AND d.driver_onboard_date IS NOT NULL
)
SELECT g.cohort_week, CAST(g.weeks_since AS BIGINT) AS weeks_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT aw.driver_id) AS BIGINT) AS active_drivers
FROM grid g LEFT JOIN aw ON aw.cohort_week = g.cohort_week AND aw.wk = g.cohort_week + INTERVAL (7 * g.weeks_since) DAY
GROUP BY 1, 2, 3
