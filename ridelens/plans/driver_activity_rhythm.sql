-- Longest streak and gap of active days per driver.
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
m AS (SELECT *, activity_date - CAST(row_number() OVER (PARTITION BY driver_id ORDER BY activity_date) AS INTEGER) AS isl,
             activity_date - lag(activity_date) OVER (PARTITION BY driver_id ORDER BY activity_date) - 1 AS gap FROM days),
s AS (SELECT driver_id, isl, count(*) AS len, min(activity_date) AS st FROM m GROUP BY 1, 2),
b AS (SELECT driver_id, len, st, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, st ASC) AS k FROM s),
g AS (SELECT driver_id, count(*) AS ad, coalesce(max(gap), 0) AS lg FROM m GROUP BY 1)
SELECT g.driver_id, CAST(g.ad AS BIGINT) AS active_days, CAST(b.len AS BIGINT) AS longest_streak, b.st AS streak_start, CAST(g.lg AS BIGINT) AS longest_gap
FROM g JOIN b ON b.driver_id = g.driver_id AND b.k = 1
