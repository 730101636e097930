-- Union of each machine's record intervals per UTC day, in minutes, and records per day.
WITH iv AS (
  SELECT equipment_id, started_at, finished_at FROM operation_logs
  WHERE equipment_id IS NOT NULL AND finished_at > started_at
),
pieces AS (
  SELECT equipment_id, CAST(d AS DATE) AS day,
         greatest(started_at, d) AS s, least(finished_at, d + INTERVAL 1 DAY) AS e
  FROM iv, LATERAL (SELECT unnest(generate_series(date_trunc('day', started_at),
                    date_trunc('day', finished_at - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d)
),
marked AS (
  SELECT *, CASE WHEN max(e) OVER w1 IS NULL OR s > max(e) OVER w1 THEN 1 ELSE 0 END AS new_run
  FROM pieces
  WINDOW w1 AS (PARTITION BY equipment_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY equipment_id, day ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
),
merged AS (
  SELECT equipment_id, day, run, epoch_us(max(e)) - epoch_us(min(s)) AS us, count(*) AS n
  FROM runs GROUP BY equipment_id, day, run
)
SELECT equipment_id, day, CAST(sum(us) AS DOUBLE) / 60000000.0 AS busy_minutes,
       CAST(sum(n) AS BIGINT) AS logs
FROM merged GROUP BY equipment_id, day
