-- Per activity week: rides, revenue, rides with a logged fare adjustment, their revenue and adjustment rows.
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
adj AS (
  SELECT ride_id,
         count(CASE WHEN event = 'fare_adjusted_at' AND "timestamp" IS NOT NULL THEN 1 END) AS n,
         max(CASE WHEN event = 'fare_adjusted_at' THEN "timestamp" END) AS last_adjusted_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
),
per_ride AS (
  SELECT CAST(date_trunc('week', activity_date) AS DATE) AS weekly, ride_id, sum(CAST(ride_cost AS DECIMAL(20,10))) AS rev
  FROM act GROUP BY 1, 2
)
SELECT p.weekly, CAST(count(*) AS BIGINT) AS rides, CAST(round(sum(p.rev), 6) AS DOUBLE) AS revenue,
       CAST(count(CASE WHEN a.n > 0 THEN 1 END) AS BIGINT) AS adjusted_rides,
       count(CASE WHEN a.n > 0 THEN 1 END) / count(*) AS adjusted_share,
       CAST(round(coalesce(sum(CASE WHEN a.n > 0 THEN p.rev END), 0), 6) AS DOUBLE) AS adjusted_revenue,
       CAST(coalesce(sum(CASE WHEN a.n > 0 THEN a.n END), 0) AS BIGINT) AS adjustment_rows,
       CAST(count(CASE WHEN a.n > 0 AND a.last_adjusted_at > a.dropped_off_at THEN 1 END) AS BIGINT) AS adjusted_after_dropoff
FROM per_ride p LEFT JOIN adj a ON p.ride_id = a.ride_id
GROUP BY p.weekly
