WITH dated AS (
    SELECT DISTINCT r.*, a.accepted_at::DATE AS activity_date
    FROM rides r
    JOIN (
        SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id
    ) a USING (ride_id)
    WHERE driver_id IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) AND a.accepted_at IS NOT NULL
),
priced AS (
    SELECT
        *,
        least(greatest((2 + 1.15 * ride_distance::DOUBLE * 0.0006214 + 0.22 * ride_duration::DOUBLE / 60 + 1.75)
            * (1 + ride_prime_time::DOUBLE / 100), 5), 400) AS fare
    FROM dated
    WHERE ride_distance IS NOT NULL AND ride_duration IS NOT NULL AND ride_prime_time IS NOT NULL
),
per_driver AS (
    SELECT
        max(activity_date) - min(activity_date) + 1 AS days_driving,
        count(DISTINCT activity_date) AS active_days,
        count(DISTINCT ride_id) AS n_rides,
        sum(fare) AS revenue
    FROM priced
    GROUP BY driver_id
),
factors AS (
    SELECT 'days_driving' AS factor, ln(days_driving) AS value, ln(revenue) AS revenue FROM per_driver
    UNION ALL SELECT 'active_share', ln(active_days / days_driving), ln(revenue) FROM per_driver
    UNION ALL SELECT 'rides_per_day', ln(n_rides / active_days), ln(revenue) FROM per_driver
    UNION ALL SELECT 'fare_per_ride', ln(revenue / n_rides), ln(revenue) FROM per_driver
)
SELECT
    factor,
    exp(avg(value)) AS typical_value,
    CASE WHEN max(revenue) > min(revenue) THEN covar_pop(value, revenue) / var_pop(revenue) END AS value_share
FROM factors
GROUP BY factor
