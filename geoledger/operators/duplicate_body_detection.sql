-- Groups of byte-identical bodies re-sent under other arrival numbers.
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE NOT regexp_full_match(body, '[\s\p{Z}\x{FEFF}]*'))
SELECT endpoint, min(body_id) AS first_body_id, count(*) AS copies, count(DISTINCT device_id) AS devices,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM b GROUP BY endpoint, body HAVING count(*) >= 2
