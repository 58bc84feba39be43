-- Per hour, the forwards with and without a settle on the same channels within one second.
WITH checked AS (
    SELECT make_timestamp(timestamp_ns // 3600000000000 * 3600000000) AS hour_start, coalesce(fee_msat, 0) AS fee,
           EXISTS (FROM htlc_feed h
                   WHERE event_type = 3 AND kind = 'settle' AND abs(h.timestamp_ns - f.timestamp_ns) <= 1000000000
                     AND incoming_channel_id = chan_id_in AND outgoing_channel_id = chan_id_out) AS seen
    FROM (FROM forward_feed QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1) f
)
SELECT hour_start, count(*) AS forward_count, count(*) FILTER (seen) AS seen_count,
       sum(if(seen, 0, fee))::BIGINT AS unseen_fee_msat, seen_count / forward_count AS coverage
FROM checked
GROUP BY hour_start
