-- The newest announcement of each node.
SELECT pub_key, ts, alias, color,
       coalesce([coalesce(a.addr, '') FOR a IN node_addresses], []) AS addrs,
       coalesce(list_sort(list_distinct([coalesce(f.feature_bit, 0) FOR f IN features])), []) AS feature_bits
FROM node_event
QUALIFY row_number() OVER (PARTITION BY pub_key ORDER BY ts DESC, seq DESC) = 1
