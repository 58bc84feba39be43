-- The down intervals of each peer's channels, merged where they overlap or touch.
WITH peers AS (
    SELECT chan_point, last(pub_key ORDER BY ts, seq) AS pub_key
    FROM channel_event WHERE event_type IN (0, 1) AND chan_point <> '' GROUP BY chan_point
), downs AS (
    SELECT chan_point, seq, ts,
           coalesce(lead(ts) OVER (PARTITION BY chan_point ORDER BY ts, seq), (SELECT max(ts) FROM channel_event))
               AS up_at
    FROM channel_event WHERE event_type IN (1, 2, 3) QUALIFY event_type = 3
), flagged AS (
    SELECT *, ts > max(up_at) OVER (PARTITION BY pub_key ORDER BY ts, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM downs JOIN peers USING (chan_point) WHERE up_at > ts
)
SELECT pub_key, min(ts) AS start_ts, max(up_at) AS end_ts, count(DISTINCT chan_point) AS channels
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY pub_key ORDER BY ts, seq) AS outage FROM flagged)
GROUP BY pub_key, outage
