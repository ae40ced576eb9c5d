-- First 200 entries of every code lookup, tenant TN001 for per-tenant lookups.
SELECT * FROM (
    SELECT lut_name,
           CAST(row_number() OVER (PARTITION BY lut_name ORDER BY COALESCE(sort, 2147483647), value COLLATE "C", entry_id) AS INTEGER) AS position,
           value, COALESCE(description, label) AS description, sort
    FROM lookup_entries
    WHERE lut_name <> 'LUT_MoistureType' AND value IS NOT NULL
      AND (lut_name NOT IN ('Rig', 'DrillerLookup', 'Grids', 'Clients') OR clnt_id = 'TN001')
) WHERE position <= 200
