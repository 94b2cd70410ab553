SELECT metric, observed_time, source, reading_id, value, received_at AT TIME ZONE 'UTC' AS received_at,
       count(DISTINCT reading_id) OVER (PARTITION BY metric, observed_time, source) AS n_reports
FROM live_readings
QUALIFY row_number() OVER (PARTITION BY metric, observed_time, source ORDER BY received_at DESC, reading_id DESC) = 1
