WITH a AS (SELECT pull_id, payload_pos, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS apos
           FROM cme_pulls),
n AS (SELECT pull_id, payload_pos, apos, e.link AS analysis_link, unnest(e.enlilList) AS x,
             generate_subscripts(e.enlilList, 1) AS rpos FROM a)
SELECT x.link AS enlil_link, analysis_link, x.modelCompletionTime AS modelCompletionTime, x.au AS au,
       x.estimatedShockArrivalTime AS estimatedShockArrivalTime, x.estimatedDuration AS estimatedDuration,
       x.rmin_re AS rmin_re, x.kp_18 AS kp_18, x.kp_90 AS kp_90, x.kp_135 AS kp_135, x.kp_180 AS kp_180,
       x.isEarthGB AS isEarthGB, x.isEarthMinorImpact AS isEarthMinorImpact
FROM n
QUALIFY row_number() OVER (PARTITION BY x.link ORDER BY pull_id DESC, payload_pos DESC, apos DESC, rpos DESC) = 1
