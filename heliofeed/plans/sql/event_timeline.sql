WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
t AS (
  SELECT flrID AS event_id, 'FLR' AS event_type, strptime(peakTime, '%Y-%m-%dT%H:%MZ') AS event_time,
         'Class ' || classType || ' solar flare' AS description,
         CASE WHEN substr(classType, 2) <> '' THEN TRY_CAST(substr(classType, 2) AS DOUBLE) END AS severity_score
  FROM f
  UNION ALL
  SELECT activityID, 'CME', strptime(startTime, '%Y-%m-%dT%H:%MZ'),
         'Coronal mass ejection' || CASE WHEN sourceLocation <> '' THEN ' from ' || sourceLocation ELSE '' END,
         NULL::DOUBLE
  FROM c
  UNION ALL
  SELECT gstID, 'GST', strptime(startTime, '%Y-%m-%dT%H:%MZ'), 'Geomagnetic storm', NULL::DOUBLE FROM g)
SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS LAST, event_id ASC) AS rank FROM t
