-- The node keys in events of any type.
SELECT DISTINCT pub_key FROM channel_event WHERE pub_key <> ''
