WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1)
, ev AS (
  SELECT flrID AS event_id, 'FLR' AS event_type, CAST(strptime(beginTime, '%Y-%m-%dT%H:%MZ') AS DATE) AS day,
         (SELECT max(pull_id) FROM flare_pulls p WHERE p.flrID = f.flrID) AS last_pull_id FROM f
  UNION ALL SELECT activityID, 'CME', CAST(strptime(startTime, '%Y-%m-%dT%H:%MZ') AS DATE),
         (SELECT max(pull_id) FROM cme_pulls p WHERE p.activityID = c.activityID) FROM c
  UNION ALL SELECT gstID, 'GST', CAST(strptime(startTime, '%Y-%m-%dT%H:%MZ') AS DATE),
         (SELECT max(pull_id) FROM storm_pulls p WHERE p.gstID = g.gstID) FROM g),
cov AS (SELECT e.event_id, e.event_type, e.last_pull_id, max(l.pull_id) AS latest_pull_id
        FROM ev e JOIN pull_log l ON l.feed = e.event_type AND l.status = 'ok' AND e.day BETWEEN l.start_date AND l.end_date
        GROUP BY e.event_id, e.event_type, e.last_pull_id),
carried AS (SELECT 'FLR' AS t, flrID AS id, pull_id FROM flare_pulls UNION SELECT 'CME', activityID, pull_id FROM cme_pulls
            UNION SELECT 'GST', gstID, pull_id FROM storm_pulls)
SELECT event_id, event_type, latest_pull_id, last_pull_id FROM cov
WHERE NOT EXISTS (SELECT 1 FROM carried WHERE t = event_type AND id = event_id AND pull_id = latest_pull_id)
