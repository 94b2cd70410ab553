SELECT DISTINCT pull_id, payload_pos, flrID, catalog, coalesce(instruments, 'null') AS instruments,
       beginTime, peakTime, endTime, classType, sourceLocation, activeRegionNum, note, submissionTime,
       versionId, link, linkedEvents, sentNotifications
FROM flare_pulls
