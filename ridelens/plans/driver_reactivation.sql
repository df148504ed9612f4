-- Drivers returning after more than 14 inactive days, with their activity in the 28 days from the return.
WITH acc AS (SELECT ride_id, max("timestamp") AS accepted_at FROM ride_events WHERE event = 'accepted_at' GROUP BY ride_id),
days AS (
  SELECT r.driver_id, CAST(a.accepted_at AS DATE) AS d, count(DISTINCT r.ride_id) AS rides
  FROM rides r JOIN acc a ON r.ride_id = a.ride_id
  WHERE r.driver_id IS NOT NULL AND a.accepted_at IS NOT NULL GROUP BY 1, 2
),
m AS (SELECT *, lag(d) OVER (PARTITION BY driver_id ORDER BY d) AS prev FROM days),
ret AS (SELECT driver_id, prev AS previous_active_date, d AS returned_on, d - prev - 1 AS break_days FROM m WHERE d - prev - 1 > 14)
SELECT t.driver_id, t.previous_active_date, t.returned_on, CAST(t.break_days AS BIGINT) AS break_days,
       CAST(count(y.d) AS BIGINT) AS active_days_after, CAST(coalesce(sum(y.rides), 0) AS BIGINT) AS rides_after
FROM ret t LEFT JOIN days y ON y.driver_id = t.driver_id AND y.d BETWEEN t.returned_on AND t.returned_on + 27
GROUP BY 1, 2, 3, 4
