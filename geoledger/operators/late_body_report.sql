-- Bodies received earlier than some body with a lower arrival number.
WITH b AS (SELECT DISTINCT ON (body_id) body_id, endpoint, device_id, received_at FROM sync_bodies),
w AS (SELECT *, max(received_at) OVER (ORDER BY body_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM b)
SELECT body_id, endpoint, device_id, received_at,
       CAST(floor(epoch(prior_max) - epoch(received_at)) AS BIGINT) AS lag_s
FROM w WHERE prior_max > received_at
