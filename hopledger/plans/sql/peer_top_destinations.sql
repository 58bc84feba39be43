-- The three best-earning outgoing peers of each incoming peer.
WITH peers AS (
    SELECT chan_id, last(pub_key ORDER BY ts, seq) AS pub_key
    FROM channel_event WHERE event_type IN (0, 1) AND chan_id <> 0 GROUP BY chan_id
), pairs AS (
    SELECT coalesce(i.pub_key, '') AS from_pub_key, coalesce(o.pub_key, '') AS to_pub_key, count(*) AS forward_count,
           sum(outgoing_amount_msat)::BIGINT AS amount_msat, sum(fee_msat)::BIGINT AS fee_msat
    FROM forwards
    LEFT JOIN peers i ON i.chan_id = incoming_channel_id
    LEFT JOIN peers o ON o.chan_id = outgoing_channel_id
    GROUP BY ALL
)
SELECT from_pub_key, to_pub_key,
       (row_number() OVER (PARTITION BY from_pub_key ORDER BY fee_msat DESC, to_pub_key))::INTEGER AS place,
       forward_count, amount_msat, fee_msat,
       coalesce(fee_msat / nullif(sum(fee_msat) OVER (PARTITION BY from_pub_key), 0), 0) AS fee_share
FROM pairs
QUALIFY place <= 3
