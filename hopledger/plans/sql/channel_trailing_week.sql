-- For every date of a channel's life, its outgoing forwards of the last 14 dates by age.
WITH calendar AS (
    SELECT outgoing_channel_id AS chan_id,
           unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
    FROM forwards GROUP BY 1
), aged AS (
    SELECT chan_id, utc_date, utc_date - f.ts::DATE AS age, fee_msat
    FROM calendar
    LEFT JOIN forwards f ON f.outgoing_channel_id = chan_id AND f.ts::DATE BETWEEN utc_date - 13 AND utc_date
)
SELECT chan_id, utc_date, count(*) FILTER (age = 0) AS day_count, count(*) FILTER (age < 7) AS week_count,
       coalesce(sum(fee_msat) FILTER (age < 7), 0)::BIGINT AS week_fee_msat,
       coalesce(sum(fee_msat) FILTER (age >= 7), 0)::BIGINT AS prior_fee_msat,
       (week_fee_msat - prior_fee_msat) / nullif(prior_fee_msat, 0) AS fee_growth
FROM aged
GROUP BY chan_id, utc_date
