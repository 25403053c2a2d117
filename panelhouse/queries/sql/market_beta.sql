-- uses: snapshots, clean_returns, trading_days
SELECT base_mt, snapshots.sym_cd, count(y)::INT AS n_days,
       if(n_days >= 60 AND min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(alpha IS NOT NULL, regr_slope(y, x), NULL) AS beta,
       if(alpha IS NOT NULL AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM snapshots JOIN trading_days ON cal_dt = base_dt
LEFT JOIN (
    SELECT stock.sym_cd, entry_no, stock.ret AS y, market.ret AS x
    FROM clean_returns AS stock JOIN clean_returns AS market USING (entry_no)
    WHERE NOT stock.is_index AND market.sym_cd = 'I.001' AND x IS NOT NULL AND y IS NOT NULL
) AS days ON days.sym_cd = snapshots.sym_cd AND entry_no BETWEEN day_no - 249 AND day_no
WHERE sym_obj
GROUP BY base_mt, snapshots.sym_cd
