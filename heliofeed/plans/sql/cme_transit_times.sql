WITH f AS (SELECT * FROM flare_pulls QUALIFY row_number() OVER (PARTITION BY flrID ORDER BY pull_id DESC, payload_pos DESC) = 1),
c AS (SELECT * FROM cme_pulls QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY pull_id DESC, payload_pos DESC) = 1),
g AS (SELECT * FROM storm_pulls QUALIFY row_number() OVER (PARTITION BY gstID ORDER BY pull_id DESC, payload_pos DESC) = 1),
rec AS (SELECT flrID AS event_id, 'FLR' AS event_type, linkedEvents FROM f
        UNION ALL SELECT activityID, 'CME', linkedEvents FROM c UNION ALL SELECT gstID, 'GST', linkedEvents FROM g),
arr AS (SELECT event_id, event_type, linkedEvents FROM rec
        WHERE json_valid(linkedEvents) AND CASE WHEN json_valid(linkedEvents) THEN json_type(linkedEvents) = 'ARRAY' ELSE false END),
el AS (SELECT event_id, event_type, unnest(json_extract(linkedEvents, '$[*]')) AS e FROM arr),
pairs AS (SELECT DISTINCT event_id, event_type, e->>'$.activityID' AS linked_id FROM el
          WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.activityID') = 'VARCHAR' AND e->>'$.activityID' <> ''),
a AS (SELECT pull_id, payload_pos, activityID, unnest(cmeAnalyses) AS e, generate_subscripts(cmeAnalyses, 1) AS pos
      FROM cme_pulls),
ma AS (SELECT e.link AS analysis_link, activityID, e.isMostAccurate AS acc, strptime(e.time21_5, '%Y-%m-%dT%H:%MZ') AS t,
              e.speed AS speed FROM a
       QUALIFY row_number() OVER (PARTITION BY e.link ORDER BY pull_id DESC, payload_pos DESC, pos DESC) = 1),
best AS (SELECT activityID AS cme_id, speed FROM ma WHERE acc
         QUALIFY row_number() OVER (PARTITION BY activityID ORDER BY t DESC NULLS LAST, analysis_link DESC) = 1),
links AS (SELECT event_id AS cme_id, linked_id AS gst_id FROM pairs WHERE event_type = 'CME'
          UNION SELECT linked_id, event_id FROM pairs WHERE event_type = 'GST')
SELECT links.cme_id, links.gst_id, strptime(c.startTime, '%Y-%m-%dT%H:%MZ') AS cme_start,
       strptime(g.startTime, '%Y-%m-%dT%H:%MZ') AS storm_start,
       (epoch_us(strptime(g.startTime, '%Y-%m-%dT%H:%MZ')) - epoch_us(strptime(c.startTime, '%Y-%m-%dT%H:%MZ'))) / 3600000000.0
         AS transit_hours,
       best.speed
FROM links JOIN c ON c.activityID = links.cme_id JOIN g ON g.gstID = links.gst_id
LEFT JOIN best ON best.cme_id = links.cme_id
