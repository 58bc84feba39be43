-- The attempts whose result, or else the end of the feed, is more than ten minutes after their offer.
SELECT incoming_channel_id, incoming_htlc_id, outgoing_channel_id, outgoing_htlc_id,
       min(timestamp_ns) FILTER (kind = 'offer') AS offered_ns,
       min(timestamp_ns) FILTER (kind IN ('settle', 'forward_fail', 'link_fail')) AS resolved_ns,
       coalesce(max(outgoing_amt_msat) FILTER (kind = 'offer'), 0) AS amount_msat
FROM htlc_feed
WHERE event_type = 3
GROUP BY 1, 2, 3, 4
HAVING coalesce(resolved_ns, (SELECT max(timestamp_ns) FROM htlc_feed)) - offered_ns > 600000000000
