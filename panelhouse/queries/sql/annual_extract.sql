-- uses: current_rows, universe_symbols
SELECT base_dt, sym_cd, revenue, op_profit, net_income, equity, assets
FROM current_rows SEMI JOIN universe_symbols USING (sym_cd)
WHERE source = 'vendor_annual' AND on_calendar AND year(base_dt) BETWEEN 2020 AND 2023
