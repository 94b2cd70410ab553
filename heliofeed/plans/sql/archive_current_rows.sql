WITH s AS (
  SELECT line_no, line->>'$.event_id' AS event_id, line->>'$.event_type' AS event_type,
         line->>'$.event_time' AS event_time, line->>'$.description' AS description,
         TRY_CAST(line->>'$.severity_score' AS DOUBLE) AS severity_score
  FROM archive_lines
  WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT event_id, line_no, event_type, event_time, description, severity_score FROM s
WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no DESC) = 1
