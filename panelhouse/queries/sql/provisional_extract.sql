-- uses: usable, universe_symbols
SELECT base_dt, sym_cd, revenue, op_profit, net_income
FROM usable SEMI JOIN universe_symbols USING (sym_cd)
WHERE source = 'vendor_provisional' AND on_calendar AND base_dt BETWEEN '2021-01-01' AND '2024-03-31'
  AND recv_ts < '2024-06-02' AND replaced_ts >= '2024-06-02' AND NOT withdrawn
