-- Calendar dates x roster drivers onboarded by then.
WITH cal AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS calendar_date FROM ride_events WHERE event = 'accepted_at')
SELECT c.calendar_date, d.driver_id, CAST(d.driver_onboard_date AS DATE) AS driver_onboard_date,
       CAST(c.calendar_date - CAST(d.driver_onboard_date AS DATE) AS BIGINT) AS days_since_onboard
FROM cal c LEFT JOIN drivers d ON CAST(d.driver_onboard_date AS DATE) <= c.calendar_date
