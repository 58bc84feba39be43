-- Outgoing forwards by the month in which their channel was seen to open, and by its age.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT chan_id, date_trunc('month', min(ts))::DATE AS cohort_month
          FROM channel_event WHERE event_type = 0 AND NOT imported AND chan_id <> 0 GROUP BY chan_id)
)
SELECT cohort_month, date_diff('month', cohort_month, ts)::INTEGER AS age_months, cohort_size,
       count(DISTINCT chan_id) AS active_channels, count(*) AS forward_count, sum(fee_msat)::BIGINT AS fee_msat,
       active_channels / cohort_size AS active_share
FROM members JOIN forwards ON outgoing_channel_id = chan_id AND ts >= cohort_month
GROUP BY 1, 2, 3
