-- Weekly revenue split into fare components.
WITH acc AS (SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id)
, d AS (
  SELECT DISTINCT r.*, CAST(a.accepted_at AS DATE) AS ad FROM rides r LEFT JOIN acc a ON r.ride_id = a.ride_id
  WHERE ride_distance IS NOT NULL AND ride_duration IS NOT NULL AND ride_prime_time IS NOT NULL
),
p AS (
  SELECT *, 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE AS dc, 0.22::DOUBLE * ride_duration / 60.0::DOUBLE AS tc,
         (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) AS sub, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS sg FROM d
),
q AS (SELECT *, CASE WHEN sg < 5 THEN 5.0 WHEN sg > 400 THEN 400.0 ELSE sg END AS fare FROM p)
SELECT CAST(date_trunc('week', ad) AS DATE) AS weekly, CAST(count(*) AS BIGINT) AS ride_rows, CAST(round(sum(CAST(2.0 AS DECIMAL(20,10))), 6) AS DOUBLE) AS base_charge,
       CAST(round(sum(CAST(dc AS DECIMAL(20,10))), 6) AS DOUBLE) AS distance_charge, CAST(round(sum(CAST(tc AS DECIMAL(20,10))), 6) AS DOUBLE) AS time_charge, CAST(round(sum(CAST(1.75 AS DECIMAL(20,10))), 6) AS DOUBLE) AS service_fee,
       CAST(round(sum(CAST(sg AS DECIMAL(20,10)) - CAST(sub AS DECIMAL(20,10))), 6) AS DOUBLE) AS surge_amount,
       CAST(round(sum(CAST(fare AS DECIMAL(20,10)) - CAST(sg AS DECIMAL(20,10))), 6) AS DOUBLE) AS bound_adjustment,
       CAST(round(sum(CAST(fare AS DECIMAL(20,10))), 6) AS DOUBLE) AS revenue
FROM q GROUP BY 1
