-- The first copy of each forward that is not stored yet.
WITH firsts AS (
    SELECT * REPLACE (coalesce(fee_msat, 0) AS fee_msat), make_timestamp((timestamp_ns + 500) // 1000) AS ts
    FROM forward_feed QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1
)
SELECT timestamp_ns AS time_ns, ts, chan_id_in AS incoming_channel_id, chan_id_out AS outgoing_channel_id,
       amt_in_msat AS incoming_amount_msat, amt_out_msat AS outgoing_amount_msat, fee_msat
FROM firsts
WHERE timestamp_ns NOT IN (SELECT time_ns FROM forwards)
