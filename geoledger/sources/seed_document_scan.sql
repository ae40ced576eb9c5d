-- Seed documents as flat project and point rows; the points map key is the project id.
WITH b AS (SELECT DISTINCT ON (body_id) body_id, body FROM sync_bodies WHERE endpoint = 'seed'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(json_extract(body, '$.projects')) = 'ARRAY' AND json_type(json_extract(body, '$.points')) = 'OBJECT'),
projects AS (
    SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.projects[' || p || ']') AS r
    FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.projects')) AS BIGINT))) t(p)),
arrays AS (SELECT body_id, e.key AS k, e.value AS a FROM ok, json_each(json_extract(ok.body, '$.points')) e),
points AS (
    SELECT body_id, k, CAST(p AS INTEGER) AS position, json_extract(a, '$[' || p || ']') AS r
    FROM arrays, unnest(range(CAST(COALESCE(json_array_length(a), 0) AS BIGINT))) t(p)
    WHERE json_type(a) = 'ARRAY')
SELECT 'project' AS kind, body_id, position, json_extract_string(r, '$.PROJ_ID') AS proj_id,
       CAST(NULL AS VARCHAR) AS point_id, json_extract_string(r, '$.PROJ_NAME') AS name, CAST(NULL AS VARCHAR) AS type,
       CAST(NULL AS DOUBLE) AS hole_depth, json_extract_string(r, '$.Location') AS location,
       json_extract_string(r, '$.Client') AS client, json_extract_string(r, '$.Engineer') AS engineer
FROM projects
UNION ALL
SELECT 'point', body_id, position, k, json_extract_string(r, '$.POINT_ID'), NULL, json_extract_string(r, '$.Type'),
       CASE WHEN json_type(json_extract(r, '$.HoleDepth')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract(r, '$.HoleDepth') AS DOUBLE) END,
       json_extract_string(r, '$.Location'), NULL, NULL
FROM points
