SELECT flrID, catalog, coalesce(instruments, 'null') AS instruments, beginTime, peakTime, endTime, classType,
       sourceLocation, activeRegionNum, note, submissionTime, versionId, link, linkedEvents, sentNotifications
FROM flare_pulls
QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1
