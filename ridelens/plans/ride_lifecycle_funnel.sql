-- Weekly requested rides reaching each milestone.
WITH wide AS (
  SELECT ride_id,
         max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS requested_at,
         max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS accepted_at,
         max(CASE WHEN event = 'arrived_at' THEN "timestamp" END) AS arrived_at,
         max(CASE WHEN event = 'picked_up_at' THEN "timestamp" END) AS picked_up_at,
         max(CASE WHEN event = 'dropped_off_at' THEN "timestamp" END) AS dropped_off_at
  FROM ride_events GROUP BY ride_id
)
SELECT CAST(date_trunc('week', CAST(requested_at AS DATE)) AS DATE) AS request_week, CAST(count(*) AS BIGINT) AS requested,
       CAST(count(accepted_at) AS BIGINT) AS accepted, CAST(count(arrived_at) AS BIGINT) AS arrived,
       CAST(count(picked_up_at) AS BIGINT) AS picked_up, CAST(count(dropped_off_at) AS BIGINT) AS dropped_off
FROM wide WHERE requested_at IS NOT NULL AND ride_id IN (SELECT ride_id FROM rides) GROUP BY 1
