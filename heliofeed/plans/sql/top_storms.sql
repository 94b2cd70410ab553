WITH k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos
           FROM storm_pulls),
m AS (SELECT gstID, e.kpIndex AS kp FROM k
      QUALIFY row_number() OVER (PARTITION BY gstID || '-kp-' || pos ORDER BY pull_id DESC, payload_pos DESC) = 1),
p AS (SELECT gstID, max(kp) AS kp_max FROM m GROUP BY gstID HAVING max(kp) IS NOT NULL),
s AS (SELECT gstID, strptime(startTime, '%Y-%m-%dT%H:%MZ') AS start_time FROM storm_pulls
      QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
r AS (SELECT s.gstID AS gst_id, start_time, kp_max,
             row_number() OVER (ORDER BY kp_max DESC, start_time DESC NULLS LAST, s.gstID ASC)::INTEGER AS rank
      FROM s JOIN p ON s.gstID = p.gstID)
SELECT * FROM r WHERE rank <= 10
