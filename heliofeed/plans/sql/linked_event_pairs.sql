WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
rec AS (SELECT flrID AS event_id, 'FLR' AS event_type, linkedEvents FROM f
        UNION ALL SELECT activityID, 'CME', linkedEvents FROM c UNION ALL SELECT gstID, 'GST', linkedEvents FROM g),
arr AS (SELECT event_id, event_type, linkedEvents FROM rec
        WHERE json_valid(linkedEvents) AND CASE WHEN json_valid(linkedEvents) THEN json_type(linkedEvents) = 'ARRAY' ELSE false END),
el AS (SELECT event_id, event_type, unnest(json_extract(linkedEvents, '$[*]')) AS e FROM arr),
pairs AS (SELECT DISTINCT event_id, event_type, e->>'$.activityID' AS linked_id FROM el
          WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.activityID') = 'VARCHAR' AND e->>'$.activityID' <> '')
SELECT event_id, event_type, linked_id FROM pairs
