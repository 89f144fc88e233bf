WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY payload) AS first_id,
           strlen(payload) >= 100 AND page_id <> first_id AS revisits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, first_id, NULL) AS refers_to
FROM payloads
