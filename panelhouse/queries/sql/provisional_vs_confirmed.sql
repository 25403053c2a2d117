-- uses: usable, current_rows
SELECT sym_cd, base_dt, n_announcements, first_revenue, first_op_profit, revenue, op_profit,
       op_profit - first_op_profit AS profit_revision,
       (confirmed_ts::DATE - announced_ts::DATE)::INT AS lead_days
FROM (FROM current_rows WHERE source = 'vendor_quarterly' AND on_calendar)
JOIN (SELECT sym_cd, base_dt, min(recv_ts) AS confirmed_ts
      FROM usable WHERE source = 'vendor_quarterly' GROUP BY ALL) USING (sym_cd, base_dt)
JOIN (SELECT sym_cd, base_dt, count(*)::INT AS n_announcements, min(recv_ts) AS announced_ts,
             first(revenue ORDER BY recv_ts, delivery_id) AS first_revenue,
             first(op_profit ORDER BY recv_ts, delivery_id) AS first_op_profit
      FROM usable WHERE source = 'vendor_provisional' AND NOT withdrawn GROUP BY ALL)
     USING (sym_cd, base_dt)
