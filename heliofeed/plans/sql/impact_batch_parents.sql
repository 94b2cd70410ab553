WITH a AS (SELECT pull_id, unnest(cmeAnalyses) AS e FROM cme_pulls),
n AS (SELECT pull_id, unnest(e.enlilList) AS x FROM a)
SELECT DISTINCT pull_id, x.link AS enlil_link FROM n WHERE len(x.impactList) > 0
