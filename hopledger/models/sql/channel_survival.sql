-- The Kaplan-Meier curve over the channels that were seen to open.
WITH live AS (
    FROM channel_event WHERE NOT imported
), lives AS (
    SELECT opened,
           (SELECT min(ts) FROM live WHERE event_type = 1 AND chan_point = o.chan_point AND ts >= opened) AS closed
    FROM (SELECT chan_point, min(ts) AS opened FROM live WHERE event_type = 0 AND chan_point <> '' GROUP BY 1) o
), ages AS (
    SELECT ((epoch_us(coalesce(closed, (SELECT max(ts) FROM live))) - epoch_us(opened)) // 86400000000)::INTEGER
               AS age_days,
           count(closed) AS closed_count, count(*) - count(closed) AS censored_count
    FROM lives GROUP BY 1
)
SELECT age_days, at_risk, closed_count, censored_count,
       product(1 - closed_count / at_risk) OVER (ORDER BY age_days) AS survival
FROM (SELECT *, (sum(closed_count + censored_count) OVER (ORDER BY age_days DESC))::BIGINT AS at_risk FROM ages)
