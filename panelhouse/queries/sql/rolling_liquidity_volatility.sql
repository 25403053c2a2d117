-- uses: clean_returns, clean_daily
SELECT sym_cd, base_dt, (count(ret) OVER recent)::INT AS n_returns,
       if(n_returns >= 20, stddev_samp(ret) OVER recent, NULL) AS volatility,
       avg(trd_amt) OVER recent AS avg_trd_amt
FROM clean_returns FULL JOIN clean_daily USING (sym_cd, base_dt, entry_no)
WINDOW recent AS (PARTITION BY sym_cd ORDER BY entry_no RANGE 59 PRECEDING)
QUALIFY NOT is_index
