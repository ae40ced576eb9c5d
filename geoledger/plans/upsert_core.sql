-- Tenant TN001 master core runs after merging valid core items (last item per key wins).
WITH c AS (SELECT * FROM (
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE endpoint = 'records'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.records')) = 'ARRAY'),
items AS (SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.records[' || p || ']') AS e
          FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.records')) AS BIGINT))) t(p)),
parts AS (SELECT body_id, position, e, json_extract(e, '$.record') AS r FROM items WHERE json_type(e) = 'OBJECT'),
fields AS (SELECT body_id, position, r,
                  json_extract(e, '$.record_type') AS t, json_extract(r, '$.id') AS i,
                  json_extract(r, '$.PROJ_ID') AS p, json_extract(r, '$.POINT_ID') AS q,
                  json_extract_string(e, '$.record_type') AS record_type,
                  json_extract_string(r, '$.id') AS i_s, json_extract_string(r, '$.PROJ_ID') AS p_s,
                  json_extract_string(r, '$.POINT_ID') AS q_s
           FROM parts WHERE json_type(r) = 'OBJECT'),
adm AS (SELECT body_id, position, record_type, r FROM fields
WHERE t IS NOT NULL AND json_type(t) <> 'NULL' AND CAST(t AS VARCHAR) <> '""' AND NOT COALESCE(json_type(t) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(t AS VARCHAR) AS DOUBLE) = 0, false)
  AND i IS NOT NULL AND json_type(i) <> 'NULL' AND CAST(i AS VARCHAR) <> '""' AND NOT COALESCE(json_type(i) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(i AS VARCHAR) AS DOUBLE) = 0, false)
  AND p IS NOT NULL AND json_type(p) <> 'NULL' AND CAST(p AS VARCHAR) <> '""' AND NOT COALESCE(json_type(p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(p AS VARCHAR) AS DOUBLE) = 0, false)
  AND q IS NOT NULL AND json_type(q) <> 'NULL' AND CAST(q AS VARCHAR) <> '""' AND NOT COALESCE(json_type(q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(q AS VARCHAR) AS DOUBLE) = 0, false))
SELECT body_id, position,
       NULLIF(regexp_replace(json_extract_string(r, '$.id'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS record_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.PROJ_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.POINT_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_id,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS top,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS base,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.TCR'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.TCR'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS tcr,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.SCR'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.SCR'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS scr,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.RQD'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.RQD'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS rqd,
       NULLIF(regexp_replace(CASE WHEN json_extract(r, '$.Remarks') IS NULL OR json_type(json_extract(r, '$.Remarks')) = 'NULL' THEN json_extract_string(r, '$.remarks') ELSE json_extract_string(r, '$.Remarks') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Diameter'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Diameter'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS diameter,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Drivability'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Drivability'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS drivability,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(json_extract_string(r, '$.DrillTime'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '[T ]\d{1,2}:\d{2}(:\d{2}(\.\d*)?)?[+-]\d{2}:?\d{2}$') THEN timezone('UTC', TRY_CAST(NULLIF(regexp_replace(json_extract_string(r, '$.DrillTime'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS TIMESTAMPTZ)) ELSE TRY_CAST(regexp_replace(NULLIF(regexp_replace(json_extract_string(r, '$.DrillTime'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), 'Z$', '') AS TIMESTAMP) END AS drill_time,
       COALESCE(CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Thickness'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Thickness'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END, round(CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END - CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END, 2)) AS thickness,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.TCRCalc') IS NULL OR json_type(json_extract(r, '$.TCRCalc')) = 'NULL' THEN json_extract_string(r, '$.TCR') ELSE json_extract_string(r, '$.TCRCalc') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.TCRCalc') IS NULL OR json_type(json_extract(r, '$.TCRCalc')) = 'NULL' THEN json_extract_string(r, '$.TCR') ELSE json_extract_string(r, '$.TCRCalc') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS tcr_calc,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.TCRLength'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.TCRLength'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS tcr_length,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.SCRLength'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.SCRLength'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS scr_length,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.RQDLength'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.RQDLength'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS rqd_length
FROM adm WHERE record_type = 'core'
)),
v AS (SELECT * FROM (
WITH c AS (
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE endpoint = 'records'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.records')) = 'ARRAY'),
items AS (SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.records[' || p || ']') AS e
          FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.records')) AS BIGINT))) t(p)),
parts AS (SELECT body_id, position, e, json_extract(e, '$.record') AS r FROM items WHERE json_type(e) = 'OBJECT'),
fields AS (SELECT body_id, position, r,
                  json_extract(e, '$.record_type') AS t, json_extract(r, '$.id') AS i,
                  json_extract(r, '$.PROJ_ID') AS p, json_extract(r, '$.POINT_ID') AS q,
                  json_extract_string(e, '$.record_type') AS record_type,
                  json_extract_string(r, '$.id') AS i_s, json_extract_string(r, '$.PROJ_ID') AS p_s,
                  json_extract_string(r, '$.POINT_ID') AS q_s
           FROM parts WHERE json_type(r) = 'OBJECT'),
adm AS (SELECT body_id, position, record_type, r FROM fields
WHERE t IS NOT NULL AND json_type(t) <> 'NULL' AND CAST(t AS VARCHAR) <> '""' AND NOT COALESCE(json_type(t) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(t AS VARCHAR) AS DOUBLE) = 0, false)
  AND i IS NOT NULL AND json_type(i) <> 'NULL' AND CAST(i AS VARCHAR) <> '""' AND NOT COALESCE(json_type(i) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(i AS VARCHAR) AS DOUBLE) = 0, false)
  AND p IS NOT NULL AND json_type(p) <> 'NULL' AND CAST(p AS VARCHAR) <> '""' AND NOT COALESCE(json_type(p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(p AS VARCHAR) AS DOUBLE) = 0, false)
  AND q IS NOT NULL AND json_type(q) <> 'NULL' AND CAST(q AS VARCHAR) <> '""' AND NOT COALESCE(json_type(q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(q AS VARCHAR) AS DOUBLE) = 0, false))
SELECT body_id, position,
       NULLIF(regexp_replace(json_extract_string(r, '$.id'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS record_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.PROJ_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.POINT_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_id,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS top,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS base,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Drivability'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Drivability'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS drivability
FROM adm WHERE record_type = 'core'
)
SELECT body_id, position, CASE
    WHEN proj_id IS NULL OR point_id IS NULL THEN 'ids_missing'
    WHEN top IS NULL OR base IS NULL THEN 'depths_missing'
    WHEN base <= top THEN 'base_not_above_top'
    WHEN NOT EXISTS (SELECT 1 FROM boreholes h WHERE h.clnt_id = 'TN001' AND h.proj_id = c.proj_id AND h.point_id = c.point_id) THEN 'point_not_found'
    WHEN drivability IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'LUT_CoreDrivability' AND TRY_CAST(l.value AS DOUBLE) = c.drivability) THEN 'drivability_unknown'
    WHEN abs(round(top, 2)) >= 1000 OR abs(round(base, 2)) >= 1000 THEN 'depth_out_of_range'
END AS error
FROM c
)),
ok AS (SELECT c.* FROM c JOIN v USING (body_id, position) WHERE v.error IS NULL),
src AS (SELECT proj_id, point_id, TRY_CAST(top AS DECIMAL(5,2)) AS top, TRY_CAST(base AS DECIMAL(5,2)) AS base,
               arg_max(struct_pack(tcr := tcr, scr := scr, rqd := rqd, remarks := remarks, diameter := diameter, drivability := drivability, drill_time := drill_time, thickness := thickness, tcr_length := tcr_length, scr_length := scr_length, rqd_length := rqd_length, tcr_calc := tcr_calc), (body_id, position)) AS x
        FROM ok GROUP BY 1, 2, 3, 4),
t AS (SELECT DISTINCT ON (clnt_id, proj_id, point_id, top, base) * FROM core_runs)
SELECT COALESCE(t.clnt_id, 'TN001') AS clnt_id, COALESCE(t.proj_id, src.proj_id) AS proj_id,
       COALESCE(t.point_id, src.point_id) AS point_id, COALESCE(t.top, src.top) AS top, COALESCE(t.base, src.base) AS base,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(round(src.x.tcr) AS SMALLINT) ELSE t.tcr END AS tcr,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(round(src.x.scr) AS SMALLINT) ELSE t.scr END AS scr,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(round(src.x.rqd) AS SMALLINT) ELSE t.rqd END AS rqd,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.remarks ELSE t.remarks END AS remarks,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(round(src.x.diameter) AS INTEGER) ELSE t.diameter END AS diameter,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(round(src.x.drivability) AS INTEGER) ELSE t.drivability END AS drivability,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.drill_time ELSE t.drill_time END AS drill_time,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(src.x.thickness AS DECIMAL(6,2)) ELSE t.thickness END AS thickness,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(src.x.tcr_length AS DECIMAL(6,2)) ELSE t.tcr_length END AS tcr_length,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(src.x.scr_length AS DECIMAL(6,2)) ELSE t.scr_length END AS scr_length,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(src.x.rqd_length AS DECIMAL(6,2)) ELSE t.rqd_length END AS rqd_length,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(src.x.tcr_calc AS DECIMAL(19,9)) ELSE t.tcr_calc END AS tcr_calc,
       CASE WHEN t.proj_id IS NULL THEN 'insert' WHEN src.proj_id IS NULL THEN 'unchanged' ELSE 'update' END AS action
FROM t FULL OUTER JOIN src ON t.clnt_id = 'TN001' AND t.proj_id = src.proj_id AND t.point_id = src.point_id
     AND t.top = src.top AND t.base = src.base
