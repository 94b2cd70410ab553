WITH a AS (SELECT pull_id, payload_pos, activityID, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS apos
           FROM cme_pulls),
ma AS (SELECT e.link AS analysis_link, activityID FROM a
       QUALIFY row_number() OVER (PARTITION BY e.link ORDER BY pull_id DESC, payload_pos DESC, apos DESC) = 1),
n AS (SELECT pull_id, payload_pos, apos, e.link AS analysis_link, unnest(e.enlilList) AS x,
             generate_subscripts(e.enlilList, 1) AS rpos FROM a),
mr AS (SELECT x.link AS enlil_link, analysis_link, x.estimatedShockArrivalTime AS arrival, x.kp_90 AS kp_90,
              x.isEarthGB AS gb FROM n
       QUALIFY row_number() OVER (PARTITION BY x.link ORDER BY pull_id DESC, payload_pos DESC, apos DESC, rpos DESC) = 1),
runs AS (SELECT mr.*, ma.activityID AS cme_id FROM mr JOIN ma USING (analysis_link))
, g AS (SELECT gstID, strptime(startTime, '%Y-%m-%dT%H:%MZ') AS st FROM storm_pulls
           QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
r AS (SELECT enlil_link, cme_id, strptime(arrival, '%Y-%m-%dT%H:%MZ') AS predicted_arrival FROM runs WHERE arrival IS NOT NULL),
cand AS (SELECT r.enlil_link, g.gstID, g.st, epoch_us(g.st) - epoch_us(r.predicted_arrival) AS d FROM r JOIN g
         ON g.st IS NOT NULL AND abs(epoch_us(g.st) - epoch_us(r.predicted_arrival)) <= 24 * 3600000000),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY enlil_link ORDER BY abs(d), st, gstID) = 1)
SELECT r.enlil_link, r.cme_id, r.predicted_arrival, best.gstID AS gst_id, best.d / 3600000000.0 AS error_hours
FROM r LEFT JOIN best USING (enlil_link)
