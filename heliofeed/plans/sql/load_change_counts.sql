WITH p AS (SELECT * FROM flare_pulls
           QUALIFY row_number() OVER (PARTITION BY pull_id, flrID ORDER BY payload_pos DESC) = 1),
c AS (SELECT pull_id, flrID,
             (catalog, coalesce(instruments, 'null'), beginTime, peakTime, endTime, classType, sourceLocation, activeRegionNum,
              note, submissionTime, versionId, link, linkedEvents, sentNotifications) AS rec FROM p),
l AS (SELECT pull_id, rec, lag(rec) OVER w AS prev, lag(pull_id) OVER w AS prev_pull FROM c
      WINDOW w AS (PARTITION BY flrID ORDER BY pull_id))
SELECT pull_id, count(*) FILTER (WHERE prev_pull IS NULL) AS inserted,
       count(*) FILTER (WHERE prev_pull IS NOT NULL AND rec IS DISTINCT FROM prev) AS updated,
       count(*) FILTER (WHERE prev_pull IS NOT NULL AND rec IS NOT DISTINCT FROM prev) AS unchanged
FROM l GROUP BY pull_id
