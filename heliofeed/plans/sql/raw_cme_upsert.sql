SELECT activityID, catalog, startTime, coalesce(instruments, 'null') AS instruments, sourceLocation,
       activeRegionNum, note, submissionTime, versionId, link, linkedEvents, sentNotifications
FROM cme_pulls
QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1
