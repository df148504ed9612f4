-- Roster ids on more than one row.
SELECT driver_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT driver_onboard_date) AS BIGINT) AS onboard_dates
FROM drivers WHERE driver_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
