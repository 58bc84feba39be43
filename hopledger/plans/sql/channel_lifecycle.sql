-- The first live event of each stage, and the time between stages.
SELECT chan_point,
       CASE WHEN bool_or(event_type = 5) THEN 'resolved' WHEN bool_or(event_type = 1) THEN 'closed'
            WHEN bool_or(event_type = 0) THEN 'open' ELSE 'pending' END AS stage,
       min(ts) FILTER (event_type = 4 AND NOT imported) AS pending_ts,
       min(ts) FILTER (event_type = 0 AND NOT imported) AS open_ts,
       min(ts) FILTER (event_type = 1 AND NOT imported) AS closed_ts,
       min(ts) FILTER (event_type = 5 AND NOT imported) AS resolved_ts,
       CASE WHEN pending_ts <= open_ts THEN epoch_us(open_ts) - epoch_us(pending_ts) END AS confirm_us,
       CASE WHEN open_ts <= closed_ts THEN epoch_us(closed_ts) - epoch_us(open_ts) END AS lifetime_us,
       CASE WHEN closed_ts <= resolved_ts THEN epoch_us(resolved_ts) - epoch_us(closed_ts) END AS resolve_us
FROM channel_event
WHERE chan_point <> '' AND event_type IN (0, 1, 4, 5)
GROUP BY chan_point
