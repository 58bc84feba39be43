-- Each forward with our latest policy at or before it, and the fee that policy asks for.
WITH ours AS (
    FROM routing_policy WHERE outbound QUALIFY row_number() OVER (PARTITION BY chan_id, ts ORDER BY seq DESC) = 1
)
SELECT time_ns, outgoing_channel_id AS chan_id, fee_msat, p.ts AS policy_ts, disabled,
       (fee_base_msat + outgoing_amount_msat::HUGEINT * fee_rate_mill_msat // 1000000)::BIGINT AS expected_fee_msat,
       CASE WHEN p.ts IS NULL THEN 'no_policy' WHEN fee_msat = expected_fee_msat THEN 'exact'
            WHEN fee_msat > expected_fee_msat THEN 'over' ELSE 'under' END AS verdict
FROM forwards f ASOF LEFT JOIN ours p ON p.chan_id = f.outgoing_channel_id AND f.ts >= p.ts
