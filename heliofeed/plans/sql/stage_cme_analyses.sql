WITH a AS (SELECT pull_id, payload_pos, activityID, unnest(cmeAnalyses) AS e,
                  generate_subscripts(cmeAnalyses, 1) AS pos FROM cme_pulls)
SELECT e.link AS analysis_link, activityID AS cme_id, e.isMostAccurate AS is_most_accurate,
       strptime(e.time21_5, '%Y-%m-%dT%H:%MZ') AS time_21_5, e.latitude AS latitude, e.longitude AS longitude,
       e.halfAngle AS half_angle, e.speed AS speed, e.type AS type, e.featureCode AS feature_code,
       e.imageType AS image_type, e.measurementTechnique AS measurement_technique, e.note AS note,
       e.levelOfData AS level_of_data, e.tilt AS tilt, e.minorHalfWidth AS minor_half_width,
       e.speedMeasuredAtHeight AS speed_measured_at_height,
       strptime(e.submissionTime, '%Y-%m-%dT%H:%MZ') AS submission_time
FROM a
QUALIFY row_number() OVER (PARTITION BY e.link ORDER BY pull_id DESC, payload_pos DESC, pos DESC) = 1
