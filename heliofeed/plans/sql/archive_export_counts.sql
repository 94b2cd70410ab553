WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
fresh AS (
  SELECT flrID AS event_id, 'FLR' AS event_type, strftime(strptime(peakTime, '%Y-%m-%dT%H:%MZ'), '%Y-%m-%dT%H:%M:%S') AS event_time,
         'Class ' || classType || ' solar flare' AS description,
         CASE WHEN substr(classType, 2) <> '' THEN TRY_CAST(substr(classType, 2) AS DOUBLE) END AS severity_score
  FROM f
  UNION ALL
  SELECT activityID, 'CME', strftime(strptime(startTime, '%Y-%m-%dT%H:%MZ'), '%Y-%m-%dT%H:%M:%S'),
         'Coronal mass ejection' || CASE WHEN sourceLocation <> '' THEN ' from ' || sourceLocation ELSE '' END, NULL::DOUBLE
  FROM c
  UNION ALL
  SELECT gstID, 'GST', strftime(strptime(startTime, '%Y-%m-%dT%H:%MZ'), '%Y-%m-%dT%H:%M:%S'), 'Geomagnetic storm', NULL::DOUBLE FROM g),
old AS (
  SELECT line->>'$.event_id' AS event_id, line->>'$.event_type' AS event_type, line->>'$.event_time' AS event_time,
         line->>'$.description' AS description, TRY_CAST(line->>'$.severity_score' AS DOUBLE) AS severity_score, line_no
  FROM archive_lines
  WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
old_current AS (SELECT * FROM old WHERE event_id <> '' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no DESC) = 1),
archive AS (
  SELECT event_id, event_type, event_time, description, severity_score FROM old_current
  WHERE event_id NOT IN (SELECT event_id FROM fresh)
  UNION ALL SELECT * FROM fresh)
SELECT (SELECT count(*) FROM archive) AS archive_total, (SELECT count(*) FROM fresh) AS fresh_rows,
       (SELECT count(*) > 0 FROM (SELECT unnest(allKpIndex) FROM storm_pulls)) AS has_snapshot
