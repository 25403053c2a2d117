-- uses: calendar_versions, current_rows
WITH dated AS (
    SELECT as_of, series AS kind, cal_dt::VARCHAR AS item, cal_dt AS item_dt FROM calendar_versions
    UNION ALL
    SELECT as_of, source, delivery_id::VARCHAR, base_dt
    FROM current_rows JOIN calendar_versions AS known
      ON known.series = current_rows.series AND cal_dt = base_dt
    UNION ALL SELECT DATE '2024-01-01', * FROM {{window_bounds as of 2024-01-01}}
    UNION ALL SELECT DATE '2024-01-10', * FROM {{window_bounds as of 2024-01-10}}
    UNION ALL SELECT DATE '2024-04-21', * FROM {{window_bounds as of 2024-04-21}}
)
SELECT run_dt, kind, item, max(item_dt) FILTER (as_of = last_run_dt) AS old_dt,
       max(item_dt) FILTER (as_of = run_dt) AS new_dt
FROM dated
JOIN (VALUES (DATE '2024-01-01', DATE '2024-01-10'), (DATE '2024-01-10', DATE '2024-04-21'))
     AS runs(last_run_dt, run_dt) ON as_of IN (last_run_dt, run_dt)
GROUP BY run_dt, kind, item
HAVING old_dt IS DISTINCT FROM new_dt
