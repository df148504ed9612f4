WITH priced AS (
    SELECT DISTINCT r.*, a.accepted_at::DATE AS activity_date
    FROM rides r
    LEFT JOIN (
        SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id
    ) a USING (ride_id)
),
cells AS (
    SELECT
        date_trunc('week', activity_date)::DATE AS weekly,
        CASE WHEN driver_id IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
            THEN 'onboard_date_available' ELSE 'unknown_onboard_date' END AS onboard_data_flag,
        ride_prime_time,
        driver_id,
        ride_id,
        activity_date,
        (2 + 1.15 * ride_distance::DOUBLE * 0.0006214 + 0.22 * ride_duration::DOUBLE / 60 + 1.75)
            * (1 + ride_prime_time::DOUBLE / 100) AS fare
    FROM priced
)
SELECT
    weekly,
    onboard_data_flag,
    ride_prime_time,
    grouping(weekly, onboard_data_flag, ride_prime_time)::INTEGER AS totalled,
    count(DISTINCT driver_id) AS drivers,
    count(DISTINCT ride_id) AS rides,
    count(DISTINCT CASE WHEN driver_id IS NOT NULL AND activity_date IS NOT NULL THEN driver_id || activity_date END) AS driver_days,
    round(sum(CASE WHEN fare < 5 THEN 5 WHEN fare > 400 THEN 400 ELSE fare END), 6) AS revenue
FROM cells
GROUP BY CUBE (weekly, onboard_data_flag, ride_prime_time)
HAVING count(*) > 0
