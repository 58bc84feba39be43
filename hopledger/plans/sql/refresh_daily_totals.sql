-- Daily totals rebuilt from the stored forwards and the first copy of each new one.
WITH everything AS (
    SELECT ts, incoming_channel_id, outgoing_channel_id, incoming_amount_msat, outgoing_amount_msat, fee_msat,
           false AS is_new
    FROM forwards
    UNION ALL
    SELECT make_timestamp((timestamp_ns + 500) // 1000), chan_id_in, chan_id_out, amt_in_msat, amt_out_msat,
           coalesce(fee_msat, 0), true
    FROM forward_feed WHERE timestamp_ns NOT IN (SELECT time_ns FROM forwards)
    QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1
), uses AS (
    SELECT ts, fee_msat, is_new, unnest([false, true]) AS is_out,
           unnest([incoming_channel_id, outgoing_channel_id]) AS chan_id,
           unnest([incoming_amount_msat, outgoing_amount_msat]) AS amount
    FROM everything
)
SELECT ts::DATE AS utc_date, chan_id,
       count(*) FILTER (NOT is_out) AS count_in, sum(if(is_out, 0, amount))::BIGINT AS amount_in_msat,
       sum(if(is_out, 0, fee_msat))::BIGINT AS fee_in_msat,
       count(*) FILTER (is_out) AS count_out, sum(if(is_out, amount, 0))::BIGINT AS amount_out_msat,
       sum(if(is_out, fee_msat, 0))::BIGINT AS fee_out_msat,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM uses
GROUP BY ALL
