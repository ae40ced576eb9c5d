-- Per user: sessions started, lower-median and longest duration in seconds.
WITH e AS (SELECT DISTINCT ON (id) * FROM auth_events WHERE session_id IS NOT NULL),
f AS (SELECT session_id, arg_min(struct_pack(st := created_at, u := user_id), (created_at, id)) AS x
      FROM e WHERE event_type = 'login_succeeded' GROUP BY session_id),
s AS (SELECT session_id, x.st AS st, x.u AS user_id FROM f),
l AS (SELECT session_id, max(created_at) AS last FROM e GROUP BY session_id),
d AS (SELECT s.user_id, CAST(date_diff('second', s.st, least(l.last, s.st + INTERVAL 30 DAY)) AS BIGINT) AS dur
      FROM s JOIN l USING (session_id) WHERE s.user_id IS NOT NULL),
r AS (SELECT user_id, dur, row_number() OVER (PARTITION BY user_id ORDER BY dur) AS rn, count(*) OVER (PARTITION BY user_id) AS n FROM d)
SELECT user_id, max(n) AS sessions, max(dur) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_s, max(dur) AS max_s
FROM r GROUP BY user_id
