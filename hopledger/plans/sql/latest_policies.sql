-- The newest policy of each channel and announcing node.
SELECT chan_id, announcing_pub_key, ts, chan_point, outbound,
       disabled, time_lock_delta, min_htlc, max_htlc_msat, fee_base_msat, fee_rate_mill_msat
FROM routing_policy
QUALIFY row_number() OVER (PARTITION BY chan_id, announcing_pub_key ORDER BY ts DESC, seq DESC) = 1
