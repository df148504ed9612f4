-- Distinct acceptance dates of the raw log.
SELECT DISTINCT CAST("timestamp" AS DATE) AS accepted_date FROM ride_events WHERE event = 'accepted_at'
