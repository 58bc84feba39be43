-- The regression of each channel's log daily forwards on the log rate in force at the start of the day.
WITH calendar AS (
    SELECT outgoing_channel_id AS chan_id,
           unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
    FROM forwards GROUP BY 1
), counted AS (
    SELECT chan_id, utc_date, count(time_ns) AS day_count
    FROM calendar LEFT JOIN forwards ON outgoing_channel_id = chan_id AND ts::DATE = utc_date GROUP BY ALL
), ours AS (
    FROM routing_policy WHERE outbound QUALIFY row_number() OVER (PARTITION BY chan_id, ts ORDER BY seq DESC) = 1
), fitted AS (
    SELECT c.chan_id, count(*)::INTEGER AS days_used,
           regr_slope(ln(1 + day_count), ln(1 + fee_rate_mill_msat)) AS slope,
           regr_intercept(ln(1 + day_count), ln(1 + fee_rate_mill_msat)) AS height
    FROM counted c ASOF JOIN ours p ON p.chan_id = c.chan_id AND c.utc_date::TIMESTAMP >= p.ts
    WHERE NOT disabled
    GROUP BY 1 HAVING count(*) >= 14 AND count(DISTINCT fee_rate_mill_msat) > 1
)
SELECT chan_id, days_used, if(abs(slope) < 0.000001, 0, slope) AS elasticity,
       if(abs(height) < 0.000001, 0, height) AS intercept
FROM fitted
