-- The channels open at the start, and what the live opens and closes made of each.
WITH initially_open AS (
    SELECT chan_point, true AS member FROM channel_event WHERE event_type IN (0, 1)
    GROUP BY chan_point HAVING last(event_type ORDER BY ts, seq) = 0
), live AS (
    SELECT if(event_type = 0, open_channel.channel_point, closed_channel.channel_point) AS chan_point,
           count(*) AS seen, last(event_type ORDER BY received_at, seq) = 0 AS ends_open
    FROM channel_feed WHERE event_type IN (0, 1) AND chan_point <> '' GROUP BY 1
)
SELECT chan_point, coalesce(member, false) AS was_open, coalesce(seen, 0) AS messages,
       coalesce(ends_open, was_open) AS is_open, (was_open::INTEGER + messages) & 1 = 1 AS is_listed
FROM initially_open FULL JOIN live USING (chan_point)
