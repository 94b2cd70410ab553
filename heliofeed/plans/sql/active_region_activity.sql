WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
u AS (SELECT activeRegionNum AS region, 1 AS is_flare, substr(classType, 1, 1) AS letter,
             strptime(beginTime, '%Y-%m-%dT%H:%MZ') AS t FROM f
      UNION ALL SELECT activeRegionNum, 0, NULL, strptime(startTime, '%Y-%m-%dT%H:%MZ') FROM c)
SELECT region, count(*) FILTER (WHERE is_flare = 1) AS n_flares, count(*) FILTER (WHERE letter = 'C') AS n_c,
       count(*) FILTER (WHERE letter = 'M') AS n_m, count(*) FILTER (WHERE letter = 'X') AS n_x,
       count(*) FILTER (WHERE is_flare = 0) AS n_cmes, min(t) AS first_time, max(t) AS last_time
FROM u WHERE region IS NOT NULL GROUP BY region
