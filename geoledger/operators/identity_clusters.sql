-- Users linked by a shared normalised e-mail, username, account e-mail or phone, grouped transitively.
WITH RECURSIVE keys AS (
    SELECT id, 'email:' || lower(trim(email)) AS k FROM app_users WHERE email IS NOT NULL AND trim(email) <> ''
    UNION SELECT id, 'user:' || lower(regexp_replace(login_username, '[^A-Za-z0-9]', '', 'g')) FROM app_users
        WHERE login_username IS NOT NULL AND regexp_replace(login_username, '[^A-Za-z0-9]', '', 'g') <> ''
    UNION SELECT id, 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM app_users
        WHERE phone IS NOT NULL AND regexp_replace(phone, '[^0-9]', '', 'g') <> ''
    UNION SELECT a.user_id, 'login:' || lower(trim(a.login_email)) FROM auth_accounts a
        JOIN app_users u ON u.id = a.user_id WHERE a.login_email IS NOT NULL AND trim(a.login_email) <> ''
),
edges AS (SELECT DISTINCT x.id AS a, y.id AS b FROM keys x JOIN keys y ON x.k = y.k),
reach(a, b) AS (
    SELECT id, id FROM app_users
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
),
label AS (SELECT a AS id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM label
