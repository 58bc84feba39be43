-- The stored peers, and those that only a live open names.
SELECT pub_key, bool_and(is_live) AS from_feed, first(ts ORDER BY is_live, ts) AS first_seen
FROM (SELECT pub_key, false AS is_live, ts FROM channel_event WHERE event_type IN (0, 1)
      UNION ALL SELECT open_channel.remote_pubkey, true, received_at FROM channel_feed WHERE event_type = 0)
WHERE pub_key <> ''
GROUP BY pub_key
