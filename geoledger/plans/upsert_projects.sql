-- Tenant TN001 master projects after merging the seed documents' projects that have an id and a name
-- (text trimmed, blanks and clients unknown to the tenant nulled).
WITH s AS (SELECT * FROM (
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
)),
c AS (SELECT body_id, position,
             NULLIF(regexp_replace(proj_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id,
             NULLIF(regexp_replace(name, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS name,
             NULLIF(regexp_replace(location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS location,
             NULLIF(regexp_replace(client, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS client,
             NULLIF(regexp_replace(engineer, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS engineer
      FROM s WHERE kind = 'project'),
p AS (SELECT proj_id, arg_max(struct_pack(n := name, l := location, c := client, e := engineer), (body_id, position)) AS x
      FROM c WHERE proj_id IS NOT NULL AND name IS NOT NULL GROUP BY proj_id),
src AS (SELECT proj_id, x.n AS proj_name, x.l AS location,
               CASE WHEN EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'Clients' AND l.clnt_id = 'TN001'
                                 AND l.value = x.c) THEN x.c END AS client, x.e AS engineer FROM p),
t AS (SELECT DISTINCT ON (clnt_id, proj_id) * FROM site_projects)
SELECT COALESCE(t.clnt_id, 'TN001') AS clnt_id, COALESCE(t.proj_id, src.proj_id) AS proj_id,
       CASE WHEN src.proj_id IS NOT NULL THEN src.proj_name ELSE t.proj_name END AS proj_name,
       CASE WHEN src.proj_id IS NOT NULL THEN src.location ELSE t.location END AS location,
       CASE WHEN src.proj_id IS NOT NULL THEN src.client ELSE t.client END AS client,
       CASE WHEN src.proj_id IS NOT NULL THEN src.engineer ELSE t.engineer END AS engineer,
       CASE WHEN t.proj_id IS NULL THEN 'insert' WHEN src.proj_id IS NULL THEN 'unchanged' ELSE 'update' END AS action
FROM t FULL OUTER JOIN src ON t.clnt_id = 'TN001' AND t.proj_id = src.proj_id
