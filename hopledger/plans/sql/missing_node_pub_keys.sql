-- The peers that the node history lacks.
SELECT DISTINCT pub_key, pub_key IN (SELECT pub_key FROM node_snapshot) AS in_snapshot
FROM channel_event
WHERE pub_key <> '' AND pub_key NOT IN (SELECT pub_key FROM node_event)
