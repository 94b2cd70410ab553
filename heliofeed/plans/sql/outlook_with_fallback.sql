WITH now AS (SELECT max(t) AS t FROM (SELECT received_at AS t FROM live_readings UNION ALL SELECT pulled_at FROM storm_pulls)),
live AS (SELECT 'live' AS origin, observed_time, value AS kp, 0 AS prio FROM live_readings, now
         WHERE metric = 'kp' AND value IS NOT NULL AND received_at <= now.t
         ORDER BY observed_time DESC, received_at DESC, reading_id DESC LIMIT 1),
k AS (SELECT pull_id, payload_pos, gstID, unnest(allKpIndex) AS e, generate_subscripts(allKpIndex, 1) - 1 AS pos FROM storm_pulls),
m AS (SELECT gstID || '-kp-' || pos AS kp_id, strptime(e.observedTime, '%Y-%m-%dT%H:%MZ') AS t, e.kpIndex AS kp FROM k
      QUALIFY row_number() OVER (PARTITION BY gstID || '-kp-' || pos ORDER BY pull_id DESC, payload_pos DESC) = 1),
snap AS (SELECT 'snapshot' AS origin, t AS observed_time, kp, 1 AS prio FROM m ORDER BY t DESC NULLS LAST, kp_id DESC LIMIT 1),
pick AS (SELECT * FROM (SELECT * FROM live UNION ALL SELECT * FROM snap) ORDER BY prio LIMIT 1),
a AS (SELECT pick.*, floor((epoch_us(now.t) - epoch_us(observed_time)) / 60000000)::BIGINT AS age FROM pick, now)
SELECT origin, observed_time, kp, CASE WHEN kp >= 7 THEN 'high' WHEN kp >= 5 THEN 'moderate' ELSE 'low' END AS aurora_chance,
       age AS age_minutes, age > 180 AS is_stale
FROM a
