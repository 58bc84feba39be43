-- Sends and receives that share a preimage, summed per channel.
WITH legs AS (
    SELECT preimage, event_type, if(event_type = 1, outgoing_channel_id, incoming_channel_id) AS chan_id,
           coalesce(if(event_type = 1, outgoing_amt_msat, incoming_amt_msat), 0) AS amount
    FROM htlc_feed WHERE kind = 'settle' AND preimage <> '' AND event_type IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY preimage, event_type ORDER BY timestamp_ns, chan_id, amount) = 1
)
SELECT a.chan_id, count(*) FILTER (a.event_type = 1) AS count_out,
       coalesce(sum(a.amount) FILTER (a.event_type = 1), 0)::BIGINT AS amount_out_msat,
       coalesce(sum(a.amount - b.amount) FILTER (a.event_type = 1), 0)::BIGINT AS cost_msat,
       count(*) FILTER (a.event_type = 2) AS count_in,
       coalesce(sum(a.amount) FILTER (a.event_type = 2), 0)::BIGINT AS amount_in_msat
FROM legs a JOIN legs b ON a.preimage = b.preimage AND a.event_type <> b.event_type
GROUP BY a.chan_id
