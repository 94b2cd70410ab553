SELECT reading_id, observed_time, value AS kp,
       CASE WHEN value >= 7 THEN 'high' WHEN value >= 5 THEN 'moderate' ELSE 'low' END AS aurora_chance
FROM live_readings WHERE metric = 'kp' AND value IS NOT NULL
ORDER BY observed_time DESC, reading_id DESC LIMIT 1
