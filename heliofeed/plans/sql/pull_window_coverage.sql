WITH span AS (SELECT min(as_of) AS lo, max(as_of) AS hi FROM pull_log),
cal AS (SELECT f.feed, CAST(d.day AS DATE) AS day
        FROM (SELECT DISTINCT feed FROM pull_log) f, span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS d(day)),
cov AS (SELECT feed, CAST(d.day AS DATE) AS day, count(*) AS n_pulls, max(pull_id) AS last_pull_id
        FROM pull_log, generate_series(start_date, end_date, INTERVAL 1 DAY) AS d(day)
        WHERE status = 'ok' GROUP BY ALL),
ev AS (
  SELECT 'FLR' AS feed, CAST(strptime(beginTime, '%Y-%m-%dT%H:%MZ') AS DATE) AS day FROM flare_pulls
  QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1
  UNION ALL
  SELECT 'CME', CAST(strptime(startTime, '%Y-%m-%dT%H:%MZ') AS DATE) FROM cme_pulls
  QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1
  UNION ALL
  SELECT 'GST', CAST(strptime(startTime, '%Y-%m-%dT%H:%MZ') AS DATE) FROM storm_pulls
  QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
evc AS (SELECT feed, day, count(*) AS n_events FROM ev WHERE day IS NOT NULL GROUP BY ALL),
days AS (SELECT feed, day FROM cal UNION SELECT feed, day FROM evc)
SELECT days.feed, days.day, coalesce(evc.n_events, 0) AS n_events, coalesce(cov.n_pulls, 0) AS n_pulls, cov.last_pull_id
FROM days LEFT JOIN evc USING (feed, day) LEFT JOIN cov USING (feed, day)
