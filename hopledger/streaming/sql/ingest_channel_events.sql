-- One event per lifecycle message with a usable channel point. Merging into {} drops the null members.
WITH lifecycle AS (
    SELECT *, CASE event_type WHEN 2 THEN active_channel.funding_txid_bytes
               WHEN 3 THEN inactive_channel.funding_txid_bytes WHEN 4 THEN pending_open_channel.txid
               WHEN 5 THEN fully_resolved_channel.funding_txid_bytes END AS txid
    FROM channel_feed
)
SELECT seq, received_at AS ts, event_type,
       coalesce(CASE event_type WHEN 0 THEN open_channel.chan_id WHEN 1 THEN closed_channel.chan_id END, 0) AS chan_id,
       CASE WHEN event_type = 0 THEN coalesce(open_channel.channel_point, '')
            WHEN event_type = 1 THEN coalesce(closed_channel.channel_point, '')
            WHEN event_type NOT BETWEEN 2 AND 5 THEN ''
            ELSE CASE WHEN regexp_full_match(txid, '[A-Za-z0-9+/]{43}=') THEN
               array_to_string(list_reverse(regexp_extract_all(lower(hex(from_base64(txid))), '..')), '')
               || ':' || coalesce([active_channel.output_index, inactive_channel.output_index,
                   pending_open_channel.output_index, fully_resolved_channel.output_index][event_type - 1], 0) END
       END AS chan_point,
       coalesce(CASE event_type WHEN 0 THEN open_channel.remote_pubkey WHEN 1 THEN closed_channel.remote_pubkey END, '')
           AS pub_key,
       false AS imported,
       json_merge_patch('{}', to_json({
           'Channel': {'OpenChannel': open_channel, 'ClosedChannel': closed_channel, 'ActiveChannel': active_channel,
                       'InactiveChannel': inactive_channel, 'PendingOpenChannel': pending_open_channel,
                       'FullyResolvedChannel': fully_resolved_channel},
           'type': event_type, 'seq': seq, 'received_at': strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f')
       }))::VARCHAR AS payload
FROM lifecycle
WHERE chan_point IS NOT NULL
