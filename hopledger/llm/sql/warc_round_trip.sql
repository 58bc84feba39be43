WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER same_payload AS response_id,
           row_number() OVER same_payload = 1 AS is_response
    FROM pages
    WINDOW same_payload AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC)
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], '')
           AS payload_digest,
       CASE WHEN is_response THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN NOT is_response THEN response_id END AS refers_to
FROM payloads
