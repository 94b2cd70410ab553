WITH r AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM cme_pulls),
a AS (SELECT pull_id, payload_pos, activityID, unnest(cmeAnalyses) AS e,
             (generate_subscripts(cmeAnalyses, 1) - 1)::INTEGER AS analysis_pos FROM r)
SELECT pull_id, payload_pos, analysis_pos, e.link AS analysis_link, activityID, e.isMostAccurate AS isMostAccurate,
       e.time21_5 AS time21_5, e.latitude AS latitude, e.longitude AS longitude, e.halfAngle AS halfAngle,
       e.speed AS speed, e.type AS type, e.featureCode AS featureCode, e.imageType AS imageType,
       e.measurementTechnique AS measurementTechnique, e.note AS note, e.levelOfData AS levelOfData,
       e.tilt AS tilt, e.minorHalfWidth AS minorHalfWidth, e.speedMeasuredAtHeight AS speedMeasuredAtHeight,
       e.submissionTime AS submissionTime
FROM a
