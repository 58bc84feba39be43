-- The set differences between the lists of consecutive announcements.
WITH lists AS (
    SELECT seq, pub_key, ts, [a.addr FOR a IN node_addresses] AS addrs, [f.feature_bit FOR f IN features] AS bits
    FROM node_event
), paired AS (
    SELECT *, lag(addrs) OVER w AS old_addrs, lag(bits) OVER w AS old_bits
    FROM lists WINDOW w AS (PARTITION BY pub_key ORDER BY ts, seq) QUALIFY row_number() OVER w > 1
)
SELECT seq, pub_key, ts,
       CASE WHEN old_addrs IS NOT NULL THEN list_sort(list_filter(addrs,
           lambda x, i: list_position(addrs, x) = i AND list_position(old_addrs, x) IS NULL), 'ASC', 'NULLS FIRST')
       END AS added_addrs,
       CASE WHEN addrs IS NOT NULL THEN list_sort(list_filter(old_addrs,
           lambda x, i: list_position(old_addrs, x) = i AND list_position(addrs, x) IS NULL), 'ASC', 'NULLS FIRST')
       END AS removed_addrs,
       CASE WHEN old_bits IS NOT NULL THEN list_sort(list_filter(bits,
           lambda x, i: list_position(bits, x) = i AND list_position(old_bits, x) IS NULL), 'ASC', 'NULLS FIRST')
       END AS added_bits,
       CASE WHEN bits IS NOT NULL THEN list_sort(list_filter(old_bits,
           lambda x, i: list_position(old_bits, x) = i AND list_position(bits, x) IS NULL), 'ASC', 'NULLS FIRST')
       END AS removed_bits
FROM paired
