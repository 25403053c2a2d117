-- uses: quarterly_series_by_day, current_rows
SELECT stored.* EXCLUDE (as_of), op_cash_flow
FROM quarterly_series_by_day AS stored
LEFT JOIN current_rows AS fresh
       ON source = 'vendor_quarterly' AND on_calendar
      AND fresh.sym_cd = stored.sym_cd AND strftime(base_dt, '%Y%m') = quarter
WHERE as_of = '2024-05-02'
