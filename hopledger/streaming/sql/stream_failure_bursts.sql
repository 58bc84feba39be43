-- Runs of ten or more distinct failures per incoming channel with gaps of at most a minute.
WITH failed AS (
    SELECT DISTINCT timestamp_ns, incoming_channel_id AS chan_id, incoming_htlc_id,
                    outgoing_channel_id, outgoing_htlc_id
    FROM htlc_feed WHERE event_type = 3 AND kind IN ('forward_fail', 'link_fail')
), spaced AS (
    SELECT *, timestamp_ns - lag(timestamp_ns) OVER (PARTITION BY chan_id ORDER BY timestamp_ns) AS gap FROM failed
)
SELECT chan_id, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns, count(*) AS failures,
       count(DISTINCT outgoing_channel_id) AS targets
FROM (SELECT *, count(*) FILTER (gap > 60000000000) OVER (PARTITION BY chan_id ORDER BY timestamp_ns) AS burst
      FROM spaced)
GROUP BY chan_id, burst
HAVING count(*) >= 10
