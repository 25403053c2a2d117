-- uses: current_rows, universe_symbols
SELECT base_dt, sym_cd, revenue, op_profit, net_income, equity, assets
FROM current_rows SEMI JOIN universe_symbols USING (sym_cd)
WHERE source = 'vendor_quarterly' AND on_calendar AND base_dt BETWEEN '2022-01-01' AND '2024-03-31'
