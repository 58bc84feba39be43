-- Our balance with each peer against the outgoing share of its traffic, held between 20 and 80 percent.
WITH sent AS (
    SELECT outgoing_channel_id AS chan_id, sum(outgoing_amount_msat) AS amount_out, sum(fee_msat) AS fee
    FROM forwards GROUP BY 1
), received AS (
    SELECT incoming_channel_id AS chan_id, sum(incoming_amount_msat) AS amount_in FROM forwards GROUP BY 1
), peers AS (
    SELECT remote_pubkey AS pub_key, sum(capacity) AS room, sum(coalesce(local_balance, 0)) AS balance,
           coalesce(sum(amount_out) / nullif(sum(amount_out) + coalesce(sum(amount_in), 0), 0), 0) AS out_share,
           coalesce(sum(fee) / nullif(sum(amount_out), 0), 0) AS earning_rate
    FROM (SELECT DISTINCT * FROM channel_snapshot) LEFT JOIN sent USING (chan_id) LEFT JOIN received USING (chan_id)
    WHERE channel_point NOT IN (SELECT channel_point FROM channel_snapshot WHERE is_closed)
    GROUP BY 1
)
SELECT pub_key, (balance - round(room * least(greatest(out_share, 0.2), 0.8)))::BIGINT * 1000 AS surplus_msat,
       earning_rate
FROM peers
