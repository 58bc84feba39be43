-- Every HTLC event with its message as JSON. Merging into {} drops the null members.
SELECT make_timestamp((timestamp_ns + 500) // 1000) AS ts, event_type, outgoing_channel_id, incoming_channel_id,
       json_merge_patch('{}', to_json(h))::VARCHAR AS payload
FROM htlc_feed h
