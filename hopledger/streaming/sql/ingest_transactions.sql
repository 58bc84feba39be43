-- The first copy of each transaction, with the listing ahead of live messages.
SELECT make_timestamp(time_stamp * 1000000) AS ts, tx_hash, amount, coalesce(num_confirmations, 0) AS num_confirmations,
       coalesce(block_hash, '') AS block_hash, coalesce(block_height, 0) AS block_height,
       coalesce(total_fees, 0) AS total_fees, coalesce(dest_addresses, []) AS dest_addresses,
       coalesce(raw_tx_hex, '') AS raw_tx_hex, coalesce(tx_label, '') AS tx_label
FROM tx_feed
QUALIFY row_number() OVER (PARTITION BY time_stamp, tx_hash ORDER BY is_live, seq) = 1
