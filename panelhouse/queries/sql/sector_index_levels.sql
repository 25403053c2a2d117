-- uses: snapshots, current_rows, trading_days, clean_returns
WITH members AS (
    SELECT base_mt, sym_cd, coalesce(sec_krx, '') AS sec_krx,
           mkt_cap * if(float_pct > 0 AND float_pct <= 100, float_pct, 100) / 100 AS start_value
    FROM snapshots
    LEFT JOIN (FROM current_rows WHERE source = 'vendor_month_end') USING (sym_cd, base_dt)
    WHERE sym_obj AND mkt_cap > 0
), paths AS (
    SELECT base_mt, sec_krx, cal_dt, start_value,
           start_value * product(1 + greatest(coalesce(ret, 0), -1))
               OVER (PARTITION BY base_mt, members.sym_cd ORDER BY cal_dt) AS end_value
    FROM members JOIN trading_days ON strftime(cal_dt, '%Y-%m') = base_mt
    LEFT JOIN clean_returns ON clean_returns.sym_cd = members.sym_cd AND base_dt = cal_dt
), totals AS (
    SELECT sec_krx, cal_dt, count(*) AS n_symbols, sum(end_value) AS closing,
           coalesce(lag(sum(end_value)) OVER (PARTITION BY sec_krx, base_mt ORDER BY cal_dt),
                    sum(start_value)) AS opening
    FROM paths GROUP BY sec_krx, base_mt, cal_dt
)
SELECT sec_krx, cal_dt AS base_dt, n_symbols, round(growth - 1, 10) AS ret,
       1000 * product(growth) OVER (PARTITION BY sec_krx ORDER BY cal_dt) AS index_level
FROM (SELECT *, if(opening = 0, 1, closing / opening) AS growth FROM totals)
