-- uses: holiday_table
SELECT cal_dt, open_dt IS NOT NULL AS is_trading,
       (count(open_dt) OVER (ORDER BY cal_dt))::INT AS trading_no,
       max(open_dt) OVER (ORDER BY cal_dt) AS on_or_before,
       min(open_dt) OVER (ORDER BY cal_dt DESC) AS on_or_after,
       max(open_dt) OVER (PARTITION BY year(cal_dt), month(cal_dt)) AS month_end_dt,
       max(open_dt) OVER (PARTITION BY year(cal_dt), quarter(cal_dt)) AS quarter_end_dt,
       max(open_dt) OVER (PARTITION BY year(cal_dt)) AS year_end_dt
FROM (
    SELECT cal_dt,
           if(isodow(cal_dt) <= 5 AND cal_dt NOT IN (SELECT h_day FROM holiday_table), cal_dt, NULL)
               AS open_dt
    FROM (SELECT range::DATE AS cal_dt FROM range(DATE '2000-01-01', DATE '2025-01-01', INTERVAL 1 DAY))
)
