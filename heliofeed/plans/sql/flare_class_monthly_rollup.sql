WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
r AS (SELECT strftime(strptime(beginTime, '%Y-%m-%dT%H:%MZ'), '%Y-%m') AS month,
             CASE WHEN coalesce(classType, '') = '' THEN '?' ELSE substr(classType, 1, 1) END AS class_letter,
             CASE WHEN substr(classType, 2) <> '' THEN TRY_CAST(substr(classType, 2) AS DOUBLE) END AS mag FROM f)
SELECT month, class_letter, count(*) AS n_flares, max(mag) AS max_magnitude FROM r GROUP BY month, class_letter
UNION ALL SELECT month, 'ALL', count(*), max(mag) FROM r GROUP BY month
UNION ALL SELECT 'ALL', 'ALL', count(*), max(mag) FROM r
