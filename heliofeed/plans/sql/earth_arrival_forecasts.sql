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
SELECT cme_id, count(*) AS n_runs, count(arrival) AS n_arrival_runs,
       min(strptime(arrival, '%Y-%m-%dT%H:%MZ')) AS first_arrival, max(kp_90) AS kp_90_max,
       coalesce(bool_or(gb), false) AS any_glancing
FROM runs GROUP BY cme_id
