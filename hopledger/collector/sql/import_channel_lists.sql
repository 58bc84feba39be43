-- The listed channels without a stored event of their kind. Merging into {} drops the null members.
SELECT taken_at AS ts, is_closed::SMALLINT AS event_type, chan_id, channel_point AS chan_point,
       remote_pubkey AS pub_key, true AS imported,
       json_merge_patch('{}', to_json(struct_pack(
           channel_point, chan_id, remote_pubkey, capacity, local_balance, remote_balance, initiator, is_private,
           closing_tx_hash, close_height, settled_balance, close_type, tags)))::VARCHAR AS payload
FROM channel_snapshot s
WHERE NOT EXISTS (FROM channel_event e WHERE e.chan_point = s.channel_point AND e.event_type = is_closed::SMALLINT)
