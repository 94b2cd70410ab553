WITH r AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM cme_pulls),
a AS (SELECT pull_id, payload_pos, activityID, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) - 1 AS ap FROM r),
n AS (SELECT pull_id, payload_pos, activityID, ap, e.link AS analysis_link, unnest(e.enlilList) AS x,
             generate_subscripts(e.enlilList, 1) - 1 AS rp FROM a)
SELECT DISTINCT 'flare' AS entity, pull_id, payload_pos, '' AS path, NULL::VARCHAR AS parent_key FROM flare_pulls WHERE flrID IS NULL
UNION ALL SELECT DISTINCT 'cme', pull_id, payload_pos, '', NULL FROM cme_pulls WHERE activityID IS NULL
UNION ALL SELECT DISTINCT 'storm', pull_id, payload_pos, '', NULL FROM storm_pulls WHERE gstID IS NULL
UNION ALL SELECT 'analysis', pull_id, payload_pos, 'cmeAnalyses[' || ap || ']', activityID FROM a WHERE e.link IS NULL
UNION ALL SELECT 'run', pull_id, payload_pos, 'cmeAnalyses[' || ap || '].enlilList[' || rp || ']', coalesce(analysis_link, activityID)
FROM n WHERE x.link IS NULL
