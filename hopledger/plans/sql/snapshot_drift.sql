-- The channel points whose stored and listed states differ.
WITH history AS (
    SELECT chan_point, if(last(event_type ORDER BY ts, seq) = 0, 'open', 'closed') AS state
    FROM channel_event WHERE event_type IN (0, 1) GROUP BY chan_point
), listed AS (
    SELECT channel_point AS chan_point, if(bool_or(is_closed), 'closed', 'open') AS state,
           last(capacity ORDER BY is_closed) AS capacity
    FROM channel_snapshot GROUP BY channel_point
)
SELECT chan_point, coalesce(h.state, 'absent') AS stored_state, coalesce(l.state, 'absent') AS listed_state, capacity
FROM history h FULL JOIN listed l USING (chan_point)
WHERE h.state IS DISTINCT FROM l.state
