-- Distinct rides raised, capped or unpriced by the fare bounds.
WITH d AS (SELECT DISTINCT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time FROM rides),
raw AS (SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * ride_distance * 0.0006214::DOUBLE + 0.22::DOUBLE * ride_duration / 60.0::DOUBLE + 1.75::DOUBLE) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE) AS f FROM d)
SELECT CAST(count(*) AS BIGINT) AS ride_rows, CAST(count(*) FILTER (WHERE f < 5) AS BIGINT) AS raised_to_min,
       CAST(count(*) FILTER (WHERE f > 400) AS BIGINT) AS capped_at_max, CAST(count(*) FILTER (WHERE f IS NULL) AS BIGINT) AS null_fares,
       CAST(count(*) FILTER (WHERE ride_distance < 0 OR ride_duration < 0) AS BIGINT) AS negative_inputs
FROM raw
