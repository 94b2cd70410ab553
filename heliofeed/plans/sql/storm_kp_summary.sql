WITH k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos
           FROM storm_pulls),
m AS (SELECT gstID, strptime(e.observedTime, '%Y-%m-%dT%H:%MZ') AS t, e.kpIndex AS kp FROM k
      QUALIFY row_number() OVER (PARTITION BY gstID || '-kp-' || pos ORDER BY pull_id DESC, payload_pos DESC) = 1),
p AS (SELECT gstID, count(*) AS n_readings, count(kp) AS n_valid, max(kp) AS kp_max, min(t) AS first_time,
             max(t) AS last_time FROM m GROUP BY gstID),
pk AS (SELECT m.gstID, min(m.t) AS peak_time FROM m JOIN p ON m.gstID = p.gstID AND m.kp = p.kp_max GROUP BY m.gstID),
s AS (SELECT DISTINCT gstID FROM storm_pulls)
SELECT s.gstID AS gst_id, coalesce(n_readings, 0) AS n_readings, coalesce(n_valid, 0) AS n_valid, kp_max, peak_time,
       CASE WHEN kp_max >= 7 THEN 'high' WHEN kp_max >= 5 THEN 'moderate' ELSE 'low' END AS peak_level,
       first_time, last_time
FROM s LEFT JOIN p ON s.gstID = p.gstID LEFT JOIN pk ON s.gstID = pk.gstID
