-- Per route: requests, bodies that are not JSON objects, bodiless requests, time range.
SELECT route, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE body IS NOT NULL
            AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE body IS NULL) AS BIGINT) AS no_body,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM api_requests GROUP BY route
