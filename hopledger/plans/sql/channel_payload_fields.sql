-- The members of the channel object inside each open or close payload.
WITH parsed AS (
    SELECT seq, event_type, chan_point,
           json_extract(if(json_valid(payload), payload, NULL),
                        CASE WHEN imported THEN '$' WHEN event_type = 0 THEN '$.Channel.OpenChannel'
                             ELSE '$.Channel.ClosedChannel' END) AS channel,
           coalesce(json_type(channel) = 'OBJECT', false) AS readable,
           readable AND event_type = 0 AS opened, readable AND event_type = 1 AS closed
    FROM channel_event WHERE event_type IN (0, 1)
)
SELECT seq, event_type, chan_point, readable,
       CASE WHEN readable THEN coalesce((channel ->> 'capacity')::BIGINT, 0) END AS capacity,
       CASE WHEN opened THEN coalesce((channel ->> 'local_balance')::BIGINT, 0) END AS local_balance,
       CASE WHEN opened THEN coalesce((channel ->> 'remote_balance')::BIGINT, 0) END AS remote_balance,
       CASE WHEN opened THEN coalesce((channel ->> 'initiator')::BOOLEAN, false) END AS initiator,
       CASE WHEN closed THEN coalesce((channel ->> 'settled_balance')::BIGINT, 0) END AS settled_balance,
       CASE WHEN closed THEN coalesce((channel ->> 'close_type')::INTEGER, 0) END AS close_type,
       CASE WHEN closed THEN coalesce(channel ->> 'closing_tx_hash', '') END AS closing_tx_hash
FROM parsed
