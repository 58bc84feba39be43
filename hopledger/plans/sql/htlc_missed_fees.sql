-- Refused attempts, with the retries within one clock hour taken as one payment.
WITH refusals AS (
    SELECT DISTINCT * REPLACE (coalesce(incoming_amt_msat, 0) AS incoming_amt_msat,
                               coalesce(outgoing_amt_msat, 0) AS outgoing_amt_msat,
                               coalesce(failure_detail, '') AS failure_detail, coalesce(preimage, '') AS preimage)
    FROM htlc_feed WHERE event_type = 3 AND kind = 'link_fail'
), payments AS (
    SELECT outgoing_channel_id AS chan_id, if(failure_detail = '', 'UNKNOWN', failure_detail) AS reason,
           incoming_channel_id, outgoing_amt_msat, timestamp_ns // 3600000000000 AS clock_hour,
           count(*) AS tries, greatest(0, max(incoming_amt_msat - outgoing_amt_msat)) AS fee
    FROM refusals GROUP BY ALL
)
SELECT chan_id, reason, sum(tries)::BIGINT AS failures, count(*) AS payments,
       sum(outgoing_amt_msat)::BIGINT AS missed_amount_msat, sum(fee)::BIGINT AS missed_fee_msat
FROM payments
GROUP BY ALL
