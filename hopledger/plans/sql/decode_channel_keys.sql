-- The bit fields of each channel id, and each well-formed channel point as bytes and in canonical form.
WITH parts AS (
    SELECT channel_id, lower(split_part(chan_point, ':', 1)) AS txid,
           try_cast(split_part(chan_point, ':', 2) AS BIGINT) AS idx,
           coalesce(regexp_full_match(chan_point, '[0-9a-fA-F]{64}:[0-9]+') AND idx < 4294967296, false) AS is_valid
    FROM edge_snapshot
)
SELECT channel_id, (channel_id >> 40)::INTEGER AS block_height, ((channel_id >> 16) & 16777215)::INTEGER AS tx_index,
       (channel_id & 65535)::INTEGER AS id_output, is_valid,
       CASE WHEN is_valid THEN base64(unhex(array_to_string(list_reverse(regexp_extract_all(txid, '..')), ''))) END
           AS funding_txid_bytes,
       CASE WHEN is_valid THEN idx END AS output_index,
       CASE WHEN is_valid THEN txid || ':' || idx END AS canonical_point
FROM parts
