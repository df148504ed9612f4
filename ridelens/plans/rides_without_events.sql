-- Ride ids with no log row.
SELECT ride_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers
FROM rides r WHERE NOT EXISTS (SELECT 1 FROM ride_events e WHERE e.ride_id = r.ride_id) GROUP BY 1
