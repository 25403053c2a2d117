-- uses: snapshots, usable
SELECT base_mt, snapshots.sym_cd, reports.base_dt AS report_dt,
       CASE source WHEN 'vendor_quarterly' THEN 'confirmed'
                   WHEN 'vendor_provisional' THEN 'provisional' END AS basis,
       revenue, net_income,
       first_value(reports.equity) OVER (candidates ORDER BY basis, report_dt DESC) AS equity
FROM snapshots
LEFT JOIN (FROM usable WHERE series = 'Q' AND on_calendar AND NOT withdrawn) AS reports
       ON reports.sym_cd = snapshots.sym_cd AND reports.base_dt <= snapshots.base_dt
      AND recv_ts < snapshots.base_dt + 1 AND replaced_ts >= snapshots.base_dt + 1
WHERE sym_obj
WINDOW candidates AS (PARTITION BY base_mt, snapshots.sym_cd)
QUALIFY row_number() OVER (candidates ORDER BY report_dt DESC, basis) = 1
