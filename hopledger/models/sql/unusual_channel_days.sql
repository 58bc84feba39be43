-- The days more than five robust deviations from their channel's median.
WITH calendar AS (
    SELECT outgoing_channel_id AS chan_id,
           unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
    FROM forwards GROUP BY 1
), counted AS (
    SELECT chan_id, utc_date, count(time_ns) AS day_count
    FROM calendar LEFT JOIN forwards ON outgoing_channel_id = chan_id AND ts::DATE = utc_date GROUP BY ALL
), centred AS (
    SELECT *, median(day_count::DOUBLE) OVER w AS median_count
    FROM counted WINDOW w AS (PARTITION BY chan_id) QUALIFY count(*) OVER w >= 14
)
SELECT *, median(abs(day_count - median_count)) OVER (PARTITION BY chan_id) AS mad,
       (day_count - median_count) / greatest(1, 1.4826 * mad) AS score
FROM centred
QUALIFY abs(score) > 5
