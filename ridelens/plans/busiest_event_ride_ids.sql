-- The 20 ride ids with the most log rows.
WITH c AS (SELECT ride_id, count(*) AS events FROM ride_events GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, ride_id ASC) AS pos FROM c)
SELECT CAST(pos AS INTEGER) AS position, ride_id, CAST(events AS BIGINT) AS events, events / (SELECT count(*) FROM ride_events)::DOUBLE AS share,
       ride_id IN (SELECT ride_id FROM rides) AS in_rides
FROM r WHERE pos <= 20
