WITH a AS (SELECT pull_id, payload_pos, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS apos FROM cme_pulls),
n AS (SELECT pull_id, payload_pos, apos, unnest(e.enlilList) AS x, generate_subscripts(e.enlilList, 1) AS rpos FROM a),
latest AS (SELECT len(x.impactList) AS k FROM n WHERE len(x.impactList) > 0
           QUALIFY row_number() OVER (PARTITION BY x.link ORDER BY pull_id DESC, payload_pos DESC, apos DESC, rpos DESC) = 1),
kp AS (SELECT DISTINCT gstID || '-kp-' || (generate_subscripts(allKpIndex, 1) - 1) AS kp_id FROM storm_pulls)
SELECT 'stg_flares' AS relation, count(DISTINCT flrID) AS row_count FROM flare_pulls
UNION ALL SELECT 'stg_cmes', count(DISTINCT activityID) FROM cme_pulls
UNION ALL SELECT 'stg_cme_analyses', count(DISTINCT e.link) FROM a
UNION ALL SELECT 'stg_cme_runs', count(DISTINCT x.link) FROM n
UNION ALL SELECT 'stg_cme_impacts', coalesce(sum(k), 0)::BIGINT FROM latest
UNION ALL SELECT 'stg_storms', count(DISTINCT gstID) FROM storm_pulls
UNION ALL SELECT 'stg_kp', count(*) FROM kp
UNION ALL SELECT 'aurora_forecast', CASE WHEN (SELECT count(*) FROM kp) > 0 THEN 1 ELSE 0 END
UNION ALL SELECT 'space_weather_timeline', (SELECT count(DISTINCT flrID) FROM flare_pulls) + (SELECT count(DISTINCT activityID) FROM cme_pulls)
                 + (SELECT count(DISTINCT gstID) FROM storm_pulls)
