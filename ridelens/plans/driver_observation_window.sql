-- Per roster driver: days from onboarding to the log end.
WITH logend AS (SELECT max(CAST("timestamp" AS DATE)) AS log_end FROM ride_events WHERE event = 'accepted_at')
SELECT d.driver_id, CAST(d.driver_onboard_date AS DATE) AS driver_onboard_date, l.log_end,
       CAST(l.log_end - CAST(d.driver_onboard_date AS DATE) AS BIGINT) AS days_since_onboard
FROM drivers d, logend l
