WITH a AS (SELECT pull_id, payload_pos, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS apos
           FROM cme_pulls),
n AS (SELECT pull_id, payload_pos, apos, unnest(e.enlilList) AS x, generate_subscripts(e.enlilList, 1) AS rpos FROM a),
latest AS (SELECT x.link AS enlil_link, len(x.impactList) AS k FROM n WHERE len(x.impactList) > 0
           QUALIFY row_number() OVER (PARTITION BY x.link ORDER BY pull_id DESC, payload_pos DESC, apos DESC, rpos DESC) = 1)
SELECT 'raw_cme' AS table_name, count(DISTINCT activityID) AS row_count FROM cme_pulls
UNION ALL SELECT 'raw_cme_analyses', count(DISTINCT e.link) FROM a
UNION ALL SELECT 'raw_cme_enlil', count(DISTINCT x.link) FROM n
UNION ALL SELECT 'raw_cme_impacts', coalesce(sum(k), 0)::BIGINT FROM latest
