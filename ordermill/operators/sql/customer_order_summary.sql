-- Per customer: orders, open and overdue ones (as of {as_of}), first and last order.
SELECT c.id AS customer_id, c.name, CAST(count(o.id) AS BIGINT) AS orders,
       CAST(count(o.id) FILTER (WHERE o.status NOT IN ('DONE', 'CANCELED')) AS BIGINT) AS open_orders,
       CAST(count(o.id) FILTER (WHERE o.status NOT IN ('DONE', 'CANCELED')
            AND o.due_date < CAST(TIMESTAMP '{as_of}' AS DATE)) AS BIGINT) AS overdue_orders,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name
