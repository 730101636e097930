-- Number of staff accounts.
SELECT CAST(count(*) AS BIGINT) AS total_users FROM users
