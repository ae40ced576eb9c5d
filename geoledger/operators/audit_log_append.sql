-- Captured events with the audit defaults, each id once.
SELECT id, event_type, account_id, user_id, session_id,
       COALESCE(lower(trim(login_identifier)), '') AS login_identifier,
       NULLIF(trim(split_part(ip_address, ',', 1)), '') AS ip_address,
       user_agent, COALESCE(metadata, '{}') AS metadata, created_at
FROM (SELECT DISTINCT ON (id) * FROM auth_events WHERE event_type IS NOT NULL AND trim(event_type) <> '')
