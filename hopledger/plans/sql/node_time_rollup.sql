-- Totals and distinct channels per day, per month and overall.
WITH uses AS (
    SELECT strftime(ts, '%Y-%m') AS month_key, strftime(ts, '%Y-%m-%d') AS day_key, outgoing_amount_msat, fee_msat,
           unnest([false, true]) AS is_out, unnest([incoming_channel_id, outgoing_channel_id]) AS chan_id
    FROM forwards
)
SELECT CASE WHEN day_key IS NOT NULL THEN 'day' WHEN month_key IS NOT NULL THEN 'month' ELSE 'all' END AS grain,
       coalesce(day_key, month_key, 'all') AS period_key, count(*) FILTER (is_out) AS forward_count,
       (coalesce(sum(outgoing_amount_msat) FILTER (is_out), 0) // 1000)::BIGINT AS amount_sat,
       (coalesce(sum(fee_msat) FILTER (is_out), 0) // 1000)::BIGINT AS fee_sat,
       count(DISTINCT chan_id) AS channels,
       1000000 * sum(fee_msat) / nullif(sum(outgoing_amount_msat), 0) AS fee_ppm
FROM uses
GROUP BY ROLLUP (month_key, day_key)
