WITH r AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM storm_pulls),
k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos FROM r)
SELECT pull_id, payload_pos, gstID || '-kp-' || pos AS kp_id, gstID, e.observedTime AS observedTime,
       e.kpIndex AS kpIndex, e.source AS source
FROM k
