-- Daily logins, failures, logouts, requests and distinct users.
WITH e AS (SELECT DISTINCT ON (id) * FROM auth_events)
SELECT CAST(created_at AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'login_succeeded') AS logins,
       count(*) FILTER (WHERE event_type = 'login_failed') AS failures,
       count(*) FILTER (WHERE event_type = 'logout') AS logouts,
       count(*) FILTER (WHERE event_type = 'session_seen') AS requests,
       count(DISTINCT user_id) AS users
FROM e GROUP BY 1
