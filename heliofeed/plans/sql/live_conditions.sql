SELECT metric, reading_id, observed_time, value, source, received_at AT TIME ZONE 'UTC' AS received_at
FROM live_readings
WHERE received_at <= (SELECT max(received_at) FROM live_readings)
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY observed_time DESC, received_at DESC, reading_id DESC) = 1
