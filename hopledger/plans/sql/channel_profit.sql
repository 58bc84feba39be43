-- Fees earned minus on-chain fees paid per listed channel, and the yearly return that makes.
WITH channels AS (
    SELECT *, split_part(channel_point, ':', 1) AS funding_hash, count(*) OVER (PARTITION BY funding_hash) AS funded
    FROM (FROM channel_snapshot QUALIFY row_number() OVER (PARTITION BY channel_point ORDER BY is_closed DESC) = 1)
), fees AS (
    SELECT tx_hash, first(total_fees ORDER BY seq) AS fee FROM tx_feed GROUP BY tx_hash
), revenue AS (
    SELECT outgoing_channel_id AS chan_id, (sum(fee_msat) // 1000)::BIGINT AS earned FROM forwards GROUP BY 1
), lives AS (
    SELECT chan_point AS channel_point,
           coalesce(max(ts) FILTER (event_type = 1), (SELECT max(ts) FROM forwards))::DATE
               - (min(ts) FILTER (event_type = 0))::DATE + 1 AS dates
    FROM channel_event GROUP BY 1
)
SELECT channel_point, chan_id, capacity, coalesce(earned, 0) AS revenue_sat,
       coalesce(closing.fee, 0) + coalesce(funding.fee, 0) // funded AS cost_sat,
       revenue_sat - cost_sat AS profit_sat, if(dates < 1, 1, dates)::INTEGER AS days_open,
       profit_sat * 365 / nullif(capacity, 0) / days_open AS apr
FROM channels
LEFT JOIN revenue USING (chan_id)
LEFT JOIN lives USING (channel_point)
LEFT JOIN fees funding ON funding.tx_hash = funding_hash
LEFT JOIN fees closing ON closing.tx_hash = closing_tx_hash
