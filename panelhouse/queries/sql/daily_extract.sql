-- uses: clean_daily, universe_symbols, trading_days
SELECT base_dt, sym_cd, close_px, volume, trd_amt, shares_out
FROM clean_daily SEMI JOIN universe_symbols USING (sym_cd)
WHERE entry_no >= (SELECT min(day_no) - 20 FROM trading_days WHERE cal_dt >= '2023-06-01')
  AND base_dt <= '2024-05-31'
