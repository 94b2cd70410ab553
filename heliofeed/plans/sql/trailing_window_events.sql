WITH w AS (SELECT CAST(max(p) AS DATE) AS d FROM (SELECT max(pulled_at) AS p FROM flare_pulls
              UNION ALL SELECT max(pulled_at) FROM cme_pulls UNION ALL SELECT max(pulled_at) FROM storm_pulls)),
e AS (
  SELECT flrID AS event_id, 'FLR' AS event_type, strptime(beginTime, '%Y-%m-%dT%H:%MZ') AS window_time FROM flare_pulls
  QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1
  UNION ALL
  SELECT activityID, 'CME', strptime(startTime, '%Y-%m-%dT%H:%MZ') FROM cme_pulls
  QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1
  UNION ALL
  SELECT gstID, 'GST', strptime(startTime, '%Y-%m-%dT%H:%MZ') FROM storm_pulls
  QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1)
SELECT e.* FROM e, w
WHERE CAST(window_time AS DATE) BETWEEN w.d - INTERVAL 7 DAY AND w.d
