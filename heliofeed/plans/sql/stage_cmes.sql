SELECT activityID AS cme_id, catalog, strptime(startTime, '%Y-%m-%dT%H:%MZ') AS start_time,
       coalesce(instruments, 'null') AS instruments, sourceLocation AS source_location,
       activeRegionNum AS active_region_num, note, strptime(submissionTime, '%Y-%m-%dT%H:%MZ') AS submission_time,
       versionId AS version_id, link, linkedEvents AS linked_events, sentNotifications AS sent_notifications
FROM cme_pulls
QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1
