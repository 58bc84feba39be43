-- The policy rows that change a setting, each valid until the next such row.
WITH starts AS (
    SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY chan_id, announcing_pub_key) AS all_rows,
           [disabled::BIGINT, time_lock_delta, min_htlc, max_htlc_msat, fee_base_msat, fee_rate_mill_msat] AS settings
    FROM routing_policy
    WINDOW w AS (PARTITION BY chan_id, announcing_pub_key ORDER BY ts, seq)
    QUALIFY settings IS DISTINCT FROM lag(settings) OVER w
)
SELECT chan_id, announcing_pub_key, (row_number() OVER w)::INTEGER AS period_no,
       ts AS valid_from, lead(ts) OVER w AS valid_to,
       coalesce(lead(place) OVER w, all_rows + 1) - place AS source_rows,
       disabled, time_lock_delta, min_htlc, max_htlc_msat, fee_base_msat, fee_rate_mill_msat
FROM starts
WINDOW w AS (PARTITION BY chan_id, announcing_pub_key ORDER BY place)
