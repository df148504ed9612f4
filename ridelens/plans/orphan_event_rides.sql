-- Log ride ids absent from rides.
SELECT ride_id, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event = 'accepted_at') AS BIGINT) AS acceptances,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ride_events e WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.ride_id = e.ride_id) GROUP BY 1
