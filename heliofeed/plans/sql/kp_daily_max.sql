WITH k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos
           FROM storm_pulls),
m AS (SELECT CAST(strptime(e.observedTime, '%Y-%m-%dT%H:%MZ') AS DATE) AS day, e.kpIndex AS kp FROM k
      QUALIFY row_number() OVER (PARTITION BY gstID || '-kp-' || pos ORDER BY pull_id DESC, payload_pos DESC) = 1),
l AS (SELECT CAST(observed_time AS DATE) AS day, value FROM live_readings WHERE metric = 'kp'
      QUALIFY row_number() OVER (PARTITION BY observed_time, source ORDER BY received_at DESC, reading_id DESC) = 1),
u AS (SELECT day, kp AS s, NULL::DOUBLE AS v FROM m WHERE kp IS NOT NULL
      UNION ALL SELECT day, NULL, value FROM l WHERE value IS NOT NULL)
SELECT day, max(s) AS storm_kp_max, max(v) AS live_kp_max FROM u WHERE day IS NOT NULL GROUP BY day
