-- Planned against actual minutes for finished steps with timed records.
WITH a AS (
  SELECT route_step_id, count(*) AS attempts,
         count(*) FILTER (WHERE finished_at > started_at) AS timed,
         sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE finished_at > started_at) AS us
  FROM operation_logs GROUP BY route_step_id
)
SELECT rs.id AS route_step_id, rs.planned_minutes,
       CAST(a.us AS DOUBLE) / 60000000.0 AS actual_minutes, CAST(a.attempts AS BIGINT) AS attempts,
       CASE WHEN rs.planned_minutes <> 0
            THEN CAST(a.us AS DOUBLE) / 60000000.0 / rs.planned_minutes END AS deviation_ratio
FROM route_steps rs JOIN a ON a.route_step_id = rs.id
WHERE rs.status = 'DONE' AND rs.planned_minutes IS NOT NULL AND a.timed > 0
