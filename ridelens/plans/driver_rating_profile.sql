-- Per driver with a completed ride: completed and rated rides, rated share and seconds from drop-off to rating.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at,
         max(CASE WHEN event = 'driver_rated_at' THEN "timestamp" END) AS driver_rated_at
  FROM ride_events GROUP BY ride_id
),
pairs AS (SELECT DISTINCT driver_id, ride_id FROM rides WHERE driver_id IS NOT NULL),
per_ride AS (
  SELECT p.driver_id, (epoch_us(w.driver_rated_at) - epoch_us(w.dropped_off_at)) / 1000000.0 AS delay_s
  FROM pairs p JOIN wide w ON p.ride_id = w.ride_id
  WHERE w.dropped_off_at IS NOT NULL
)
SELECT driver_id,
       CAST(count(*) AS BIGINT) AS completed_rides,
       CAST(count(delay_s) AS BIGINT) AS rated_rides,
       count(delay_s) / count(*) AS rated_share,
       avg(delay_s) AS avg_rating_delay_s,
       max(delay_s) AS max_rating_delay_s,
       CAST(count(CASE WHEN delay_s < 0 THEN 1 END) AS BIGINT) AS ratings_before_dropoff
FROM per_ride GROUP BY driver_id
