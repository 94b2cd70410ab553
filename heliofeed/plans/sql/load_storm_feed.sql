WITH k AS (SELECT gstID, generate_subscripts(allKpIndex, 1) - 1 AS pos FROM storm_pulls)
SELECT 'raw_gst' AS table_name, count(DISTINCT gstID) AS row_count FROM storm_pulls
UNION ALL SELECT 'raw_gst_kp_index', count(DISTINCT gstID || '-kp-' || pos) FROM k
