-- The feed split at the whole second of the newest stored forward.
WITH resumed AS (SELECT coalesce(max(time_ns), 0) AS ns FROM forwards), marked AS (
    SELECT *, timestamp_ns >= (SELECT ns // 1000000000 * 1000000000 FROM resumed) AS is_fetched,
           timestamp_ns NOT IN (SELECT time_ns FROM forwards)
               AND row_number() OVER (PARTITION BY timestamp_ns ORDER BY seq) = 1 AS is_new
    FROM forward_feed
)
SELECT (FROM resumed) AS cursor_before_ns, count(*) FILTER (is_fetched) AS fetched,
       count(*) FILTER (is_fetched AND is_new) AS appended, fetched - appended AS ignored,
       count(*) FILTER (is_new AND NOT is_fetched) AS left_behind,
       coalesce(sum(fee_msat) FILTER (is_fetched AND is_new), 0)::BIGINT AS appended_fee_msat,
       greatest((FROM resumed), max(timestamp_ns)) AS cursor_after_ns
FROM marked
