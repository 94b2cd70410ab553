WITH r AS (SELECT DISTINCT ON (pull_id, payload_pos) * FROM cme_pulls),
a AS (SELECT pull_id, payload_pos, unnest(cmeAnalyses) AS e,
             (generate_subscripts(cmeAnalyses, 1) - 1)::INTEGER AS analysis_pos FROM r),
n AS (SELECT pull_id, payload_pos, analysis_pos, unnest(e.enlilList) AS x,
             (generate_subscripts(e.enlilList, 1) - 1)::INTEGER AS run_pos FROM a),
i AS (SELECT pull_id, payload_pos, analysis_pos, run_pos, x.link AS enlil_link, unnest(x.impactList) AS m,
             (generate_subscripts(x.impactList, 1) - 1)::INTEGER AS impact_pos FROM n)
SELECT pull_id, payload_pos, analysis_pos, run_pos, impact_pos, enlil_link, m.location AS location,
       m.arrivalTime AS arrivalTime, m.isGlancingBlow AS isGlancingBlow, m.isMinorImpact AS isMinorImpact
FROM i
