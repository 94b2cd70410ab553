SELECT gstID, startTime, link, linkedEvents, submissionTime, versionId, sentNotifications
FROM storm_pulls
QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1
