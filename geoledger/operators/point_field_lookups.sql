-- The five point-form lookups, 200 entries each, tenant TN001 for per-tenant lookups.
SELECT CASE lut_name WHEN 'LUT_HoleType' THEN 'holeTypes' WHEN 'LUT_HoleStatus' THEN 'statuses'
                     WHEN 'Rig' THEN 'rigs' WHEN 'DrillerLookup' THEN 'drillers' ELSE 'grids' END AS field,
       position, value, description, sort
FROM (
    SELECT lut_name,
           CAST(row_number() OVER (PARTITION BY lut_name ORDER BY COALESCE(sort, 2147483647), value COLLATE "C", entry_id) AS INTEGER) AS position,
           value, COALESCE(description, label) AS description, sort
    FROM lookup_entries
    WHERE lut_name IN ('LUT_HoleType', 'LUT_HoleStatus', 'Rig', 'DrillerLookup', 'Grids') AND value IS NOT NULL
      AND (lut_name NOT IN ('Rig', 'DrillerLookup', 'Grids') OR clnt_id = 'TN001')
) WHERE position <= 200
