WITH RECURSIVE f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
rec AS (SELECT flrID AS event_id, 'FLR' AS event_type, linkedEvents FROM f
        UNION ALL SELECT activityID, 'CME', linkedEvents FROM c UNION ALL SELECT gstID, 'GST', linkedEvents FROM g),
arr AS (SELECT event_id, event_type, linkedEvents FROM rec
        WHERE json_valid(linkedEvents) AND CASE WHEN json_valid(linkedEvents) THEN json_type(linkedEvents) = 'ARRAY' ELSE false END),
el AS (SELECT event_id, event_type, unnest(json_extract(linkedEvents, '$[*]')) AS e FROM arr),
pairs AS (SELECT DISTINCT event_id, event_type, e->>'$.activityID' AS linked_id FROM el
          WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.activityID') = 'VARCHAR' AND e->>'$.activityID' <> '')
, keys AS (SELECT flrID AS node FROM f UNION SELECT activityID FROM c UNION SELECT gstID FROM g),
nodes AS (SELECT node FROM keys UNION SELECT linked_id FROM pairs),
edges AS (SELECT event_id AS a, linked_id AS b FROM pairs UNION SELECT linked_id, event_id FROM pairs),
reach AS (SELECT node, node AS other FROM nodes
          UNION SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a),
grp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node),
sizes AS (SELECT group_id, count(*) AS group_size FROM grp GROUP BY group_id)
SELECT grp.node AS event_id, grp.group_id, sizes.group_size, grp.node IN (SELECT node FROM keys) AS stored
FROM grp JOIN sizes USING (group_id)
