SELECT pull_id, flrID AS event_id, 'FLR' AS event_type, count(DISTINCT payload_pos) AS n_positions, max(payload_pos) AS kept_pos
FROM flare_pulls GROUP BY pull_id, flrID HAVING count(DISTINCT payload_pos) >= 2
UNION ALL
SELECT pull_id, activityID, 'CME', count(DISTINCT payload_pos), max(payload_pos)
FROM cme_pulls GROUP BY pull_id, activityID HAVING count(DISTINCT payload_pos) >= 2
UNION ALL
SELECT pull_id, gstID, 'GST', count(DISTINCT payload_pos), max(payload_pos)
FROM storm_pulls GROUP BY pull_id, gstID HAVING count(DISTINCT payload_pos) >= 2
