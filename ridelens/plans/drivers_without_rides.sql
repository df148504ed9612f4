-- Roster rows with no rides.
SELECT driver_id, driver_onboard_date FROM drivers d WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.driver_id = d.driver_id)
