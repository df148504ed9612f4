WITH active AS (
    SELECT driver_id, min(accepted_at)::DATE AS first_active_date
    FROM rides
    LEFT JOIN (
        SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id
    ) a USING (ride_id)
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
),
matched AS (
    SELECT
        coalesce(d.driver_id, a.driver_id) AS driver_id,
        CASE WHEN d.driver_onboard_date::DATE > a.first_active_date THEN NULL ELSE d.driver_onboard_date END AS onboarded,
        d.driver_id IS NOT NULL AS on_roster,
        first_active_date
    FROM (SELECT * FROM drivers WHERE driver_id IS NOT NULL) d
    FULL JOIN active a ON d.driver_id = a.driver_id
)
SELECT
    driver_id,
    coalesce(onboarded, first_active_date::TIMESTAMP) AS driver_onboard_date,
    CASE WHEN onboarded IS NOT NULL THEN 'roster' WHEN first_active_date IS NOT NULL THEN 'first ride' END AS date_source,
    on_roster,
    first_active_date
FROM matched
