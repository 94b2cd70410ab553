WITH a AS (SELECT pull_id, payload_pos, activityID, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS pos
           FROM cme_pulls),
m AS (SELECT e.link AS analysis_link, activityID, e.isMostAccurate AS acc, strptime(e.time21_5, '%Y-%m-%dT%H:%MZ') AS t,
             e.speed AS speed, e.type AS type, e.halfAngle AS half_angle, e.latitude AS latitude, e.longitude AS longitude
      FROM a QUALIFY row_number() OVER (PARTITION BY e.link ORDER BY pull_id DESC, payload_pos DESC, pos DESC) = 1)
SELECT activityID AS cme_id, analysis_link, t AS time_21_5, speed, type, half_angle, latitude, longitude
FROM m WHERE acc
QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY t DESC NULLS LAST, analysis_link DESC) = 1
