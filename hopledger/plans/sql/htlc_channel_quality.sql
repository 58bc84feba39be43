-- Outcomes and hold time percentiles of the attempts through each outgoing channel.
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
SELECT outgoing_channel_id AS chan_id, count(*) AS attempts, count(*) FILTER (outcome = 'settle') AS settled,
       count(*) FILTER (outcome = 'forward_fail') AS forward_failed,
       count(*) FILTER (outcome = 'link_fail') AS link_failed,
       count(*) FILTER (outcome = 'unresolved') AS unresolved,
       settled / nullif(count(resolved_ns), 0) AS success_rate,
       list(hold_ns ORDER BY hold_ns NULLS LAST)[(50 * count(hold_ns) + 99) // 100] AS median_hold_ns,
       list(hold_ns ORDER BY hold_ns NULLS LAST)[(95 * count(hold_ns) + 99) // 100] AS p95_hold_ns
FROM attempts
GROUP BY 1
