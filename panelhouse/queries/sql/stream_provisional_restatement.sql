-- uses: current_rows
SELECT sym_cd, base_dt, if(source = 'vendor_quarterly', 'confirmed', 'provisional') AS basis,
       revenue, op_profit, net_income
FROM current_rows WHERE series = 'Q' AND on_calendar
QUALIFY row_number() OVER (PARTITION BY sym_cd, base_dt ORDER BY basis) = 1
