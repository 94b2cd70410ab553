SELECT DISTINCT pull_id, payload_pos, gstID, startTime, link, linkedEvents, submissionTime, versionId,
       sentNotifications
FROM storm_pulls
