WITH r AS (SELECT observed_time AS t, value FROM live_readings WHERE metric = 'kp'
           QUALIFY row_number() OVER (PARTITION BY observed_time, source ORDER BY received_at DESC, reading_id DESC) = 1),
k AS (SELECT t, value FROM r WHERE value >= 5),
g AS (SELECT t, value, CASE WHEN lag(t) OVER (ORDER BY t) IS NULL
                             OR t - lag(t) OVER (ORDER BY t) > INTERVAL 180 MINUTE THEN 1 ELSE 0 END AS new FROM k),
e AS (SELECT t, value, sum(new) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g)
SELECT min(t) AS episode_start, max(t) AS episode_end, count(*) AS n_readings, max(value) AS kp_max,
       CASE WHEN max(value) >= 7 THEN 'high' ELSE 'moderate' END AS level
FROM e GROUP BY ep
