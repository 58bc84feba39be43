-- The addresses that occur in more than one transaction.
WITH paid AS (
    SELECT unnest(list_distinct(dest_addresses)) AS address, amount, make_timestamp(time_stamp * 1000000) AS ts
    FROM (FROM tx_feed QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY seq) = 1)
)
SELECT address, count(*) AS tx_count, count(*) FILTER (amount < 0) AS spend_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM paid
WHERE address <> ''
GROUP BY address
HAVING count(*) > 1
