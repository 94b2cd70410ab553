SELECT DISTINCT pull_id, payload_pos, activityID, catalog, startTime, coalesce(instruments, 'null') AS instruments,
       sourceLocation, activeRegionNum, note, submissionTime, versionId, link, linkedEvents, sentNotifications
FROM cme_pulls
