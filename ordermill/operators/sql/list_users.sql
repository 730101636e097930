-- Staff accounts, newest first, without credentials.
SELECT id, username, full_name, role, created_at FROM users
ORDER BY created_at DESC NULLS FIRST, id
