-- The listed announcements of our peers that differ from the history at the time of the snapshot.
WITH stored_nodes AS (
    SELECT pub_key, ts, seq,
           {'alias': coalesce(alias, ''), 'color': coalesce(color, ''),
            'addresses': coalesce([[coalesce(a.network, ''), coalesce(a.addr, '')] FOR a IN node_addresses], []),
            'features': coalesce(list_sort(list_distinct([
                {'bit': coalesce(f.feature_bit, 0), 'name': coalesce(f.feature_name, ''),
                 'required': coalesce(f.is_required, false), 'known': coalesce(f.is_known, false)}
                FOR f IN features])), [])} AS said
    FROM node_event
), new_nodes AS (
    FROM (SELECT pub_key, taken_at AS ts,
           {'alias': coalesce(alias, ''), 'color': coalesce(color, ''),
            'addresses': coalesce([[coalesce(a.network, ''), coalesce(a.addr, '')] FOR a IN addresses], []),
            'features': coalesce(list_sort(list_distinct([
                {'bit': coalesce(f.feature_bit, 0), 'name': coalesce(f.feature_name, ''),
                 'required': coalesce(f.is_required, false), 'known': coalesce(f.is_known, false)}
                FOR f IN features])), [])} AS said
          FROM node_snapshot) s
    WHERE pub_key <> '' AND pub_key IN (SELECT pub_key FROM channel_event)
      AND said IS DISTINCT FROM (SELECT last(n.said ORDER BY n.ts, n.seq) FROM stored_nodes n
                                 WHERE n.pub_key = s.pub_key AND n.ts <= s.ts)
)
SELECT pub_key, ts, said.alias AS alias, said.color AS color, [a[2] FOR a IN said.addresses] AS addrs,
       list_sort(list_distinct([f.bit FOR f IN said.features])) AS feature_bits
FROM new_nodes
