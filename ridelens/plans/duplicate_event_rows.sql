-- Identical log rows logged more than once.
SELECT ride_id, event, "timestamp", CAST(count(*) AS BIGINT) AS copies FROM ride_events GROUP BY ALL HAVING count(*) > 1
