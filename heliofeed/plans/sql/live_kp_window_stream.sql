WITH r AS (SELECT *, time_bucket(INTERVAL 3 HOUR, observed_time) AS window_start FROM live_readings
           WHERE metric = 'kp' AND value IS NOT NULL),
c AS (SELECT * FROM r WHERE received_at <= (window_start + INTERVAL 9 HOUR) AT TIME ZONE 'UTC'
      QUALIFY row_number() OVER (PARTITION BY observed_time, source ORDER BY received_at DESC, reading_id DESC) = 1)
SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS n_readings, max(value) AS kp_max,
       avg(value) AS kp_mean
FROM c GROUP BY window_start
