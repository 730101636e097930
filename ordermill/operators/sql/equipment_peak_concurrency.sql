-- Most records running at one instant per machine, and the earliest such instant.
WITH ev AS (
  SELECT equipment_id, started_at AS ts, 1 AS delta FROM operation_logs
  WHERE equipment_id IS NOT NULL AND finished_at > started_at
  UNION ALL
  SELECT equipment_id, finished_at, -1 FROM operation_logs
  WHERE equipment_id IS NOT NULL AND finished_at > started_at
),
r AS (
  SELECT equipment_id, ts, sum(delta) OVER (PARTITION BY equipment_id ORDER BY ts, delta
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM ev
)
SELECT equipment_id, CAST(max(running) AS BIGINT) AS peak, arg_min(ts, (-running, ts)) AS peak_at
FROM r GROUP BY equipment_id
