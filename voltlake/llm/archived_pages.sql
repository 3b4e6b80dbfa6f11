WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Every five hexadecimal digits make four letters of base 32.
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + (('0x' || substr(digest, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) % 32,
                  1)
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM payloads
