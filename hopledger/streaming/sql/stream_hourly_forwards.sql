-- Totals per hour and outgoing channel over the first copy of each forward in the feed.
WITH firsts AS (
    SELECT * REPLACE (coalesce(fee_msat, 0) AS fee_msat), make_timestamp((timestamp_ns + 500) // 1000) AS ts
    FROM forward_feed QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1
)
SELECT date_trunc('hour', ts) AS hour_start, chan_id_out AS chan_id, count(*) AS forward_count,
       sum(amt_out_msat)::BIGINT AS amount_msat, max(amt_out_msat) AS max_amount_msat, sum(fee_msat)::BIGINT AS fee_msat
FROM firsts
GROUP BY 1, 2
