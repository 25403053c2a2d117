-- uses: snapshots, point_in_time_fundamentals, monthly_excess_returns, clean_daily
SELECT base_mt, sym_cd, sec_krx, mkt_cap, ln(nullif(mkt_cap, 0)) AS log_cap,
       net_income / nullif(mkt_cap, 0) AS earnings_yield, equity / nullif(mkt_cap, 0) AS book_to_price,
       ret AS ret_1m, avg_trd_amt
FROM (SELECT *, strftime(base_dt, '%Y-%m') AS ret_mt FROM snapshots)
JOIN point_in_time_fundamentals USING (base_mt, sym_cd)
LEFT JOIN monthly_excess_returns USING (sym_cd, ret_mt)
LEFT JOIN (SELECT sym_cd, strftime(base_dt, '%Y-%m') AS ret_mt, avg(trd_amt) AS avg_trd_amt
           FROM clean_daily GROUP BY ALL) USING (sym_cd, ret_mt)
