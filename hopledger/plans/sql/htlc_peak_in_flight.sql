-- What was in flight on a channel at the instant of each of its offers.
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
), flights AS (
    SELECT outgoing_channel_id AS chan_id, offered_ns, resolved_ns, amount_msat FROM attempts WHERE hold_ns > 0
), levels AS (
    SELECT s.chan_id, at_ns, started, count(*) AS in_flight, sum(amount_msat) AS locked_msat
    FROM (SELECT chan_id, offered_ns AS at_ns, count(*) AS started FROM flights GROUP BY ALL) s
    JOIN flights f ON f.chan_id = s.chan_id AND f.offered_ns <= at_ns AND at_ns < f.resolved_ns
    GROUP BY ALL
)
SELECT chan_id, sum(started)::BIGINT AS attempts, max(in_flight) AS peak_count,
       first(at_ns ORDER BY in_flight DESC, at_ns) AS peak_at_ns, max(locked_msat)::BIGINT AS peak_msat
FROM levels
GROUP BY chan_id
