SELECT flrID AS flr_id, catalog, strptime(beginTime, '%Y-%m-%dT%H:%MZ') AS begin_time,
       strptime(peakTime, '%Y-%m-%dT%H:%MZ') AS peak_time, strptime(endTime, '%Y-%m-%dT%H:%MZ') AS end_time,
       classType AS class_type, substr(classType, 1, 1) AS flare_class,
       CASE WHEN substr(classType, 2) <> '' THEN TRY_CAST(substr(classType, 2) AS DOUBLE) END AS flare_magnitude,
       sourceLocation AS source_location, activeRegionNum AS active_region_num, note,
       strptime(submissionTime, '%Y-%m-%dT%H:%MZ') AS submission_time, versionId AS version_id, link,
       coalesce(instruments, 'null') AS instruments, linkedEvents AS linked_events, sentNotifications AS sent_notifications
FROM flare_pulls
QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1
