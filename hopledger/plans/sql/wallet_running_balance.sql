-- The first copy of each transaction with the sum of all amounts up to it.
SELECT tx_hash, make_timestamp(time_stamp * 1000000) AS ts, amount, coalesce(total_fees, 0) AS fee_sat,
       CASE WHEN tx_hash IN (SELECT split_part(channel_point, ':', 1) FROM channel_snapshot) THEN 'funding'
            WHEN tx_hash IN (SELECT closing_tx_hash FROM channel_snapshot) THEN 'closing' ELSE 'other' END AS category,
       (sum(amount) OVER (ORDER BY time_stamp, seq))::BIGINT AS balance_sat
FROM (FROM tx_feed QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY seq) = 1)
