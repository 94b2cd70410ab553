SELECT gstID AS gst_id, strptime(startTime, '%Y-%m-%dT%H:%MZ') AS start_time, link, linkedEvents AS linked_events,
       strptime(submissionTime, '%Y-%m-%dT%H:%MZ') AS submission_time, versionId AS version_id,
       sentNotifications AS sent_notifications
FROM storm_pulls
QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1
