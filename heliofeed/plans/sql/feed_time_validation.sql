WITH f AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM flare_pulls),
c AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM cme_pulls),
g AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM storm_pulls),
a AS (SELECT pull_id, payload_pos, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) - 1 AS ap FROM c),
n AS (SELECT pull_id, payload_pos, ap, unnest(e.enlilList) AS x, generate_subscripts(e.enlilList, 1) - 1 AS rp FROM a),
i AS (SELECT pull_id, payload_pos, ap, rp, unnest(x.impactList) AS m, generate_subscripts(x.impactList, 1) - 1 AS ip FROM n),
k AS (SELECT pull_id, payload_pos, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS kp FROM g),
v AS (
  SELECT 'FLR' AS feed, pull_id, payload_pos, unnest(['beginTime', 'peakTime', 'endTime', 'submissionTime']) AS field,
         unnest([beginTime, peakTime, endTime, submissionTime]) AS value FROM f
  UNION ALL SELECT 'CME', pull_id, payload_pos, unnest(['startTime', 'submissionTime']), unnest([startTime, submissionTime]) FROM c
  UNION ALL SELECT 'GST', pull_id, payload_pos, unnest(['startTime', 'submissionTime']), unnest([startTime, submissionTime]) FROM g
  UNION ALL SELECT 'CME', pull_id, payload_pos, 'cmeAnalyses[' || ap || '].time21_5', e.time21_5 FROM a
  UNION ALL SELECT 'CME', pull_id, payload_pos, 'cmeAnalyses[' || ap || '].submissionTime', e.submissionTime FROM a
  UNION ALL SELECT 'CME', pull_id, payload_pos, 'cmeAnalyses[' || ap || '].enlilList[' || rp || '].modelCompletionTime',
                   x.modelCompletionTime FROM n
  UNION ALL SELECT 'CME', pull_id, payload_pos, 'cmeAnalyses[' || ap || '].enlilList[' || rp || '].estimatedShockArrivalTime',
                   x.estimatedShockArrivalTime FROM n
  UNION ALL SELECT 'CME', pull_id, payload_pos,
                   'cmeAnalyses[' || ap || '].enlilList[' || rp || '].impactList[' || ip || '].arrivalTime', m.arrivalTime FROM i
  UNION ALL SELECT 'GST', pull_id, payload_pos, 'allKpIndex[' || kp || '].observedTime', e.observedTime FROM k)
SELECT feed, pull_id, payload_pos, field, value FROM v
WHERE value IS NOT NULL
  AND NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
           AND try_strptime(value, '%Y-%m-%dT%H:%MZ') IS NOT NULL)
