WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1)
, ev AS (
  SELECT 'FLR' AS feed, strptime(beginTime, '%Y-%m-%dT%H:%MZ') AS t, strptime(submissionTime, '%Y-%m-%dT%H:%MZ') AS s FROM f
  UNION ALL SELECT 'CME', strptime(startTime, '%Y-%m-%dT%H:%MZ'), strptime(submissionTime, '%Y-%m-%dT%H:%MZ') FROM c
  UNION ALL SELECT 'GST', strptime(startTime, '%Y-%m-%dT%H:%MZ'), strptime(submissionTime, '%Y-%m-%dT%H:%MZ') FROM g),
l AS (SELECT feed, strftime(t, '%Y-%m') AS month, floor((epoch_us(s) - epoch_us(t)) / 60000000)::BIGINT AS minutes
      FROM ev WHERE t IS NOT NULL AND s IS NOT NULL)
SELECT feed, month, count(*) AS n, quantile_disc(minutes, 0.5) AS median_minutes, max(minutes) AS max_minutes
FROM l GROUP BY feed, month
