-- Per lookup: which fields it uses and how many rows it has.
SELECT lut_name,
       starts_with(lut_name, 'LUT_') OR bool_or(value IS NOT NULL) AS is_lookup,
       bool_or(value IS NOT NULL) AS has_value, bool_or(description IS NOT NULL) AS has_description,
       bool_or(label IS NOT NULL) AS has_label, bool_or(sort IS NOT NULL) AS has_sort,
       bool_or(clnt_id IS NOT NULL) AS has_tenant, count(*) AS rows
FROM lookup_entries GROUP BY lut_name
