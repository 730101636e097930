-- Each order's status at its latest change at or before {as_of}.
WITH h AS (SELECT * FROM order_status_history WHERE changed_at <= TIMESTAMP '{as_of}'),
m AS (SELECT order_id, max(changed_at) AS changed_at FROM h GROUP BY order_id),
s AS (
  SELECT m.order_id, m.changed_at, min(h.status) AS lo, max(h.status) AS hi
  FROM m JOIN h ON h.order_id = m.order_id AND h.changed_at = m.changed_at
  GROUP BY m.order_id, m.changed_at
)
SELECT order_id, CASE WHEN lo = hi THEN lo END AS status, changed_at, lo <> hi AS ambiguous FROM s
