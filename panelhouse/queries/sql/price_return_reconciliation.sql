-- uses: clean_daily, clean_returns, split_days
SELECT sym_cd, base_dt, ret, close_px * coalesce(ratio, 1) / nullif(last_close, 0) - 1 AS price_ret,
       if(ret = -1, 'write_off', 'differs') AS finding
FROM clean_daily
JOIN clean_returns USING (sym_cd, base_dt, entry_no)
JOIN (SELECT sym_cd, entry_no + 1 AS entry_no, close_px AS last_close FROM clean_daily)
     USING (sym_cd, entry_no)
LEFT JOIN (SELECT sym_cd, split_dt AS base_dt, ratio FROM split_days) USING (sym_cd, base_dt)
WHERE abs(ret - price_ret) > 0.001
