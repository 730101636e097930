-- Accounts whose username is requested by an account request with a string username.
SELECT u.id, u.username, u.role FROM users u
WHERE u.username IN (
  SELECT json_extract_string(body, '$.username') FROM api_requests
  WHERE route = 'POST /users'
    AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN json_type(body, '$.username') = 'VARCHAR' ELSE false END)
