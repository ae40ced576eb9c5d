-- Users with a normalised application role and its rank.
SELECT id, employee_code, login_username, full_name, initials, role_title,
       CASE WHEN app_role IN ('FieldUser', 'Maintenance', 'Supervisor', 'Administrator', 'SuperUser')
            THEN app_role ELSE 'FieldUser' END AS app_role,
       CASE app_role WHEN 'Maintenance' THEN 1 WHEN 'Supervisor' THEN 2 WHEN 'Administrator' THEN 3
                     WHEN 'SuperUser' THEN 4 ELSE 0 END AS role_rank,
       division, region, email, phone, is_active
FROM app_users
