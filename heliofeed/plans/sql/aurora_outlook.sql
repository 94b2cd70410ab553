WITH k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos
           FROM storm_pulls),
m AS (SELECT gstID || '-kp-' || pos AS kp_id, gstID, strptime(e.observedTime, '%Y-%m-%dT%H:%MZ') AS t,
             e.kpIndex AS kp, e.source AS source FROM k
      QUALIFY row_number() OVER (PARTITION BY gstID || '-kp-' || pos ORDER BY pull_id DESC, payload_pos DESC) = 1)
SELECT gstID AS gst_id, t AS last_observed_time, kp AS last_kp_index, source,
       CASE WHEN kp >= 7 THEN 'high' WHEN kp >= 5 THEN 'moderate' ELSE 'low' END AS aurora_chance,
       (SELECT max(pulled_at) FROM storm_pulls) AT TIME ZONE 'UTC' AS calculated_at
FROM m ORDER BY t DESC NULLS LAST, kp_id DESC LIMIT 1
