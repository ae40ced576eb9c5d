-- Session requests resolved to users while the session is live.
WITH e AS (SELECT DISTINCT ON (id) * FROM auth_events),
st AS (SELECT session_id, arg_min(struct_pack(t := created_at, a := account_id), (created_at, id)) AS x
      FROM e WHERE event_type = 'login_succeeded' AND session_id IS NOT NULL GROUP BY session_id),
s AS (SELECT session_id, x.t AS started_at, x.a AS account_id FROM st),
o AS (SELECT session_id, min(created_at) AS revoked_at FROM e WHERE event_type = 'logout' AND session_id IS NOT NULL GROUP BY session_id),
live AS (SELECT k.id AS account_id, k.user_id FROM auth_accounts k JOIN app_users u ON u.id = k.user_id
         WHERE k.is_active AND u.is_active),
r AS (SELECT e.id, e.session_id, e.created_at AS t, s.started_at, s.account_id, o.revoked_at, live.user_id
      FROM e LEFT JOIN s USING (session_id) LEFT JOIN o USING (session_id) LEFT JOIN live ON live.account_id = s.account_id
      WHERE e.event_type = 'session_seen'),
f AS (SELECT *, COALESCE(started_at IS NOT NULL AND started_at <= t AND t < started_at + INTERVAL 30 DAY
                 AND (revoked_at IS NULL OR revoked_at > t) AND user_id IS NOT NULL, false) AS active FROM r)
SELECT id, session_id, active, CASE WHEN active THEN account_id END AS account_id,
       CASE WHEN active THEN user_id END AS user_id
FROM f
