-- Account and session state folded from the event log.
WITH e AS (SELECT DISTINCT ON (id) * FROM auth_events),
ok AS (SELECT account_id, arg_max(created_at, (created_at, id)) ok_at, arg_max(id, (created_at, id)) ok_id
       FROM e WHERE account_id IS NOT NULL AND event_type = 'login_succeeded' GROUP BY 1),
acct AS (SELECT DISTINCT account_id FROM e WHERE account_id IS NOT NULL),
f AS (SELECT e.account_id, count(*) n, max(e.created_at) last_f FROM e LEFT JOIN ok USING (account_id)
      WHERE e.event_type = 'login_failed' AND e.account_id IS NOT NULL
        AND (ok.ok_at IS NULL OR (e.created_at, e.id) > (ok.ok_at, ok.ok_id)) GROUP BY 1)
SELECT 'account' AS kind, a.account_id AS subject, ok.ok_at AS last_login_at, COALESCE(f.n, 0) AS failed_count,
       f.last_f AS last_failed_at, NULL::TIMESTAMP AS started_at, NULL::TIMESTAMP AS expires_at,
       NULL::TIMESTAMP AS last_seen_at, NULL::TIMESTAMP AS revoked_at
FROM acct a LEFT JOIN ok USING (account_id) LEFT JOIN f USING (account_id)
UNION ALL
SELECT 'session', session_id, NULL, NULL, NULL,
       min(created_at) FILTER (WHERE event_type = 'login_succeeded'),
       min(created_at) FILTER (WHERE event_type = 'login_succeeded') + INTERVAL 30 DAY,
       max(created_at), min(created_at) FILTER (WHERE event_type = 'logout')
FROM e WHERE session_id IS NOT NULL GROUP BY session_id
