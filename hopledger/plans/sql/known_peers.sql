-- The peers named by opens and closes.
SELECT pub_key, count(DISTINCT chan_point) AS channels, min(ts) AS first_ts, max(ts) AS last_ts
FROM channel_event
WHERE event_type IN (0, 1)
GROUP BY pub_key
