-- The sliding hours that hold three or more distinct drops of one channel.
WITH dropped AS (
    SELECT DISTINCT received_at,
           CASE WHEN regexp_full_match(funding_txid_bytes, '[A-Za-z0-9+/]{43}=') THEN
               array_to_string(list_reverse(regexp_extract_all(lower(hex(from_base64(funding_txid_bytes))), '..')), '')
               || ':' || coalesce(output_index, 0) END AS chan_point
    FROM (SELECT received_at, unnest(inactive_channel) FROM channel_feed WHERE event_type = 3)
), windowed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTES, received_at) - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE AS window_start
    FROM dropped WHERE chan_point IS NOT NULL
)
SELECT chan_point, window_start, count(*) AS drops, min(received_at) AS first_ts, max(received_at) AS last_ts
FROM windowed
GROUP BY ALL
HAVING count(*) >= 3
