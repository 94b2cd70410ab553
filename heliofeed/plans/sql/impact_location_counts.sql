WITH a AS (SELECT pull_id, payload_pos, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS apos
           FROM cme_pulls),
n AS (SELECT pull_id, payload_pos, apos, unnest(e.enlilList) AS x, generate_subscripts(e.enlilList, 1) AS rpos FROM a),
latest AS (SELECT x.link AS enlil_link, x.impactList AS impacts FROM n WHERE len(x.impactList) > 0
           QUALIFY row_number() OVER (PARTITION BY x.link ORDER BY pull_id DESC, payload_pos DESC, apos DESC, rpos DESC) = 1),
i AS (SELECT enlil_link, unnest(impacts) AS m FROM latest)
SELECT m.location AS location, strftime(strptime(m.arrivalTime, '%Y-%m-%dT%H:%MZ'), '%Y-%m') AS month,
       count(*) AS n_impacts, count(DISTINCT enlil_link) AS n_runs, count(*) FILTER (WHERE m.isGlancingBlow) AS n_glancing
FROM i GROUP BY ALL
