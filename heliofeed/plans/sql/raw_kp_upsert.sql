WITH k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos
           FROM storm_pulls)
SELECT gstID || '-kp-' || pos AS kp_id, gstID, e.observedTime AS observedTime, e.kpIndex AS kpIndex, e.source AS source
FROM k
QUALIFY row_number() OVER (PARTITION BY gstID || '-kp-' || pos ORDER BY pull_id DESC, payload_pos DESC) = 1
