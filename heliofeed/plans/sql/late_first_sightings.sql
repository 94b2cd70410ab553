WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1)
, ev AS (
  SELECT flrID AS event_id, 'FLR' AS event_type, strptime(f.beginTime, '%Y-%m-%dT%H:%MZ') AS event_time,
         (SELECT min(pulled_at) FROM flare_pulls p WHERE p.flrID = f.flrID) AS first_pulled_at FROM f
  UNION ALL SELECT activityID, 'CME', strptime(c.startTime, '%Y-%m-%dT%H:%MZ'),
         (SELECT min(pulled_at) FROM cme_pulls p WHERE p.activityID = c.activityID) FROM c
  UNION ALL SELECT gstID, 'GST', strptime(g.startTime, '%Y-%m-%dT%H:%MZ'),
         (SELECT min(pulled_at) FROM storm_pulls p WHERE p.gstID = g.gstID) FROM g),
d AS (SELECT *, epoch_us(first_pulled_at) - epoch_us(event_time) AS us FROM ev)
SELECT event_id, event_type, event_time, first_pulled_at AT TIME ZONE 'UTC' AS first_pulled_at, floor(us / 3600000000)::BIGINT AS delay_hours
FROM d WHERE us > 48 * 3600000000
