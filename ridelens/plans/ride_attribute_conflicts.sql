-- Ride ids exported with differing attributes.
WITH v AS (SELECT ride_id, driver_id, ride_distance, ride_duration, ride_prime_time, count(*) AS n FROM rides GROUP BY ALL)
SELECT ride_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers,
       CAST(max(ride_distance) - min(ride_distance) AS BIGINT) AS distance_spread
FROM v GROUP BY 1 HAVING count(*) > 1
