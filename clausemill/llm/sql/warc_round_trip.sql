WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(digest, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) % 32]
            FOR i IN range(32)], '') AS payload_digest,
       if(page_id = first_page, 'response', 'revisit') AS record_type, nullif(first_page, page_id) AS refers_to,
       NULL::VARCHAR AS error
FROM payloads
