-- The channel events in the layout of schema version 2.
SELECT seq, ts, event_type::VARCHAR AS event_type, chan_id, chan_point, pub_key, payload
FROM channel_event
