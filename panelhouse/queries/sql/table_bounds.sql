-- uses: current_rows
SELECT source AS table_name, min(base_dt) AS first_dt, max(base_dt) AS last_dt,
       count(sym_cd) AS n_rows, count(DISTINCT sym_cd) AS n_symbols
FROM (SELECT unnest(['vendor_daily', 'vendor_returns', 'index_returns', 'vendor_quarterly',
                     'vendor_provisional', 'vendor_annual', 'vendor_month_end']) AS source)
LEFT JOIN current_rows USING (source)
GROUP BY source
