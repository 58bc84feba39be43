-- Capacity and balances per peer over the channels that are listed as open only.
SELECT remote_pubkey AS pub_key, coalesce(n.alias, '') AS alias, count(*) AS channels,
       sum(capacity)::BIGINT AS capacity_sat,
       sum(coalesce(local_balance, 0))::BIGINT AS local_sat,
       sum(coalesce(remote_balance, 0))::BIGINT AS remote_sat,
       local_sat + remote_sat AS total_sat,
       coalesce(100 * local_sat / nullif(total_sat, 0), 0) AS local_pct,
       coalesce(100 * remote_sat / nullif(total_sat, 0), 0) AS remote_pct
FROM (SELECT DISTINCT * FROM channel_snapshot) c
LEFT JOIN node_snapshot n ON n.pub_key = c.remote_pubkey
WHERE channel_point NOT IN (SELECT channel_point FROM channel_snapshot WHERE is_closed)
GROUP BY 1, 2
