WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1)
SELECT * FROM (
  SELECT flrID AS event_id, 'FLR' AS event_type, count(DISTINCT pull_id) AS n_pulls, count(DISTINCT versionId) AS n_versions,
         max(versionId) AS max_version, min(pulled_at) AT TIME ZONE 'UTC' AS first_seen, max(pulled_at) AT TIME ZONE 'UTC' AS last_seen,
         count(DISTINCT (catalog, instruments, beginTime, peakTime, endTime, classType, sourceLocation, activeRegionNum, note,
                         submissionTime, versionId, link, linkedEvents, sentNotifications)) > 1 AS changed
  FROM flare_pulls GROUP BY flrID
  UNION ALL
  SELECT activityID, 'CME', count(DISTINCT pull_id), count(DISTINCT versionId), max(versionId), min(pulled_at) AT TIME ZONE 'UTC', max(pulled_at) AT TIME ZONE 'UTC',
         count(DISTINCT (catalog, startTime, instruments, sourceLocation, activeRegionNum, note, submissionTime, versionId, link,
                         linkedEvents, sentNotifications, cmeAnalyses)) > 1
  FROM cme_pulls GROUP BY activityID
  UNION ALL
  SELECT gstID, 'GST', count(DISTINCT pull_id), count(DISTINCT versionId), max(versionId), min(pulled_at) AT TIME ZONE 'UTC', max(pulled_at) AT TIME ZONE 'UTC',
         count(DISTINCT (startTime, link, linkedEvents, submissionTime, versionId, sentNotifications, allKpIndex)) > 1
  FROM storm_pulls GROUP BY gstID)
