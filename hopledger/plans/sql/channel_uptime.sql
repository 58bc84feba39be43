-- The time from each active or inactive event to the channel's next state event.
WITH spans AS (
    SELECT chan_point, event_type,
           epoch_us(coalesce(lead(ts) OVER w, (SELECT max(ts) FROM channel_event))) - epoch_us(ts) AS micros,
           count(*) FILTER (event_type <> 3) OVER w AS spell
    FROM channel_event WHERE chan_point <> '' AND event_type IN (1, 2, 3)
    WINDOW w AS (PARTITION BY chan_point ORDER BY ts, seq)
), spells AS (
    SELECT chan_point, event_type, spell, sum(micros) AS micros FROM spans WHERE event_type <> 1 GROUP BY ALL
)
SELECT chan_point, coalesce(sum(micros) FILTER (event_type = 2), 0)::BIGINT AS active_us,
       coalesce(sum(micros) FILTER (event_type = 3), 0)::BIGINT AS inactive_us,
       count(*) FILTER (event_type = 3) AS outages,
       coalesce(max(micros) FILTER (event_type = 3), 0)::BIGINT AS longest_outage_us,
       active_us / nullif(active_us + inactive_us, 0) AS uptime
FROM spells
GROUP BY chan_point
