-- Rides accepted at two or more distinct times.
SELECT ride_id, CAST(count(DISTINCT "timestamp") AS BIGINT) AS acceptances, min("timestamp") AS first_accepted_at,
       max("timestamp") AS last_accepted_at, CAST(min("timestamp") AS DATE) <> CAST(max("timestamp") AS DATE) AS date_changed
FROM ride_events WHERE event = 'accepted_at' AND "timestamp" IS NOT NULL GROUP BY 1 HAVING count(DISTINCT "timestamp") > 1
