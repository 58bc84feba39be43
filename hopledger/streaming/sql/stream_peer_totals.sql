-- Totals per peer over the first copy of each forward in the feed.
WITH firsts AS (
    SELECT * REPLACE (coalesce(fee_msat, 0) AS fee_msat), make_timestamp((timestamp_ns + 500) // 1000) AS ts
    FROM forward_feed QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1
), uses AS (
    SELECT fee_msat, unnest([false, true]) AS is_out, unnest([chan_id_in, chan_id_out]) AS chan_id,
           unnest([amt_in_msat, amt_out_msat]) AS amount
    FROM firsts
), peers AS (
    SELECT chan_id, last(pub_key ORDER BY ts, seq) AS peer
    FROM channel_event WHERE event_type IN (0, 1) AND chan_id <> 0 GROUP BY chan_id
)
SELECT coalesce(peer, '') AS pub_key,
       (sum(if(is_out, 0, amount)) // 1000)::BIGINT AS amount_in,
       (sum(if(is_out, 0, fee_msat)) // 1000)::BIGINT AS fee_in, count(*) FILTER (NOT is_out) AS count_in,
       (sum(if(is_out, amount, 0)) // 1000)::BIGINT AS amount_out,
       (sum(if(is_out, fee_msat, 0)) // 1000)::BIGINT AS fee_out, count(*) FILTER (is_out) AS count_out
FROM uses LEFT JOIN peers USING (chan_id)
GROUP BY 1
