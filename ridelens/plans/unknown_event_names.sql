-- Log rows per raw name outside the five milestones.
SELECT event, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT ride_id) AS BIGINT) AS rides FROM ride_events
WHERE event IS NULL OR event NOT IN ('requested_at', 'accepted_at', 'arrived_at', 'picked_up_at', 'dropped_off_at') GROUP BY 1
