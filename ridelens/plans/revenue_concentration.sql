-- Share of revenue of the top 1% and 10% of drivers.
WITH priced AS (
  SELECT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time,
         CASE WHEN s < 5 THEN 5.0 WHEN s > 400 THEN 400.0 ELSE s END AS ride_cost,
         CASE WHEN b < 5 THEN 5.0 WHEN b > 400 THEN 400.0 ELSE b END AS base_cost
  FROM (SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS s, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) AS b FROM rides) r
)
, d AS (SELECT DISTINCT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time, ride_cost FROM priced WHERE driver_id IS NOT NULL),
per AS (SELECT driver_id, sum(CAST(ride_cost AS DECIMAL(20,10))) AS rev FROM d GROUP BY 1 HAVING sum(CAST(ride_cost AS DECIMAL(20,10))) IS NOT NULL),
r AS (SELECT rev, row_number() OVER (ORDER BY rev DESC) AS rk, count(*) OVER () AS n FROM per)
SELECT CAST(count(*) AS BIGINT) AS drivers, CAST(round(sum(rev), 6) AS DOUBLE) AS total_revenue,
       CAST(sum(rev) FILTER (WHERE rk <= ceil(n * 0.01)) AS DOUBLE) / CAST(sum(rev) AS DOUBLE) AS top_1pct_share,
       CAST(sum(rev) FILTER (WHERE rk <= ceil(n * 0.10)) AS DOUBLE) / CAST(sum(rev) AS DOUBLE) AS top_10pct_share
FROM r
