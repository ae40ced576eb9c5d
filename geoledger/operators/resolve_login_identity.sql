-- The active account each login attempt's identifier names (lowest account id wins).
WITH e AS (SELECT DISTINCT ON (id) * FROM auth_events),
a AS (SELECT id, COALESCE(trim(login_identifier), '') AS s FROM e WHERE event_type IN ('login_failed', 'login_succeeded')),
c AS (SELECT k.id AS account_id, k.user_id, lower(u.login_username) AS uname, lower(k.login_email) AS mail
      FROM auth_accounts k JOIN app_users u ON u.id = k.user_id WHERE k.is_active AND u.is_active),
m AS (SELECT a.id, c.account_id, c.user_id FROM a JOIN c
        ON c.uname = lower(regexp_replace(a.s, '[^A-Za-z0-9]', '', 'g')) OR c.mail = lower(a.s))
SELECT a.id, w.account_id, w.user_id
FROM a LEFT JOIN (SELECT id, arg_min(account_id, account_id) AS account_id, arg_min(user_id, account_id) AS user_id
                  FROM m GROUP BY id) w USING (id)
