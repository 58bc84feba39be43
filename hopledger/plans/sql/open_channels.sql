-- The channel points whose newest open or close is an open.
SELECT chan_point, chan_id, pub_key, ts, imported
FROM channel_event
WHERE event_type IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY chan_point ORDER BY ts DESC, seq DESC) = 1 AND event_type = 0
