-- Usable hole-type codes in display order.
SELECT CAST(row_number() OVER (ORDER BY COALESCE(sort, 2147483647), value COLLATE "C", entry_id) AS INTEGER) AS position,
       value, description
FROM lookup_entries
WHERE lut_name = 'LUT_HoleType' AND value IS NOT NULL AND trim(value) <> ''
