-- The events of each forwarding attempt, folded into one row.
WITH attempts AS (
    SELECT incoming_channel_id, incoming_htlc_id, outgoing_channel_id, outgoing_htlc_id,
           coalesce(first(kind ORDER BY timestamp_ns, ending) FILTER (ending > 0), 'unresolved') AS outcome,
           min(timestamp_ns) FILTER (kind = 'offer') AS offered_ns,
           min(timestamp_ns) FILTER (ending > 0) AS resolved_ns,
           CASE WHEN resolved_ns >= offered_ns THEN resolved_ns - offered_ns END AS hold_ns,
           coalesce(max(outgoing_amt_msat), 0) AS amount_msat
    FROM (SELECT *, list_position(['settle', 'forward_fail', 'link_fail'], kind) AS ending FROM htlc_feed)
    WHERE event_type = 3
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM attempts
