-- Each page's payload, and the page that stores it if that is another.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM ranked
