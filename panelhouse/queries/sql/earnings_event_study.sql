-- uses: usable, trading_days, clean_returns
WITH news AS (
    SELECT sym_cd, base_dt, recv_ts::DATE AS recv_dt, op_profit,
           if(table_name = 'quarterly', 'confirmed', 'provisional') AS basis
    FROM usable WHERE series = 'Q' AND on_calendar AND NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY sym_cd, base_dt
                               ORDER BY recv_ts, table_name, delivery_id) = 1
), events AS (
    SELECT news.sym_cd, news.base_dt, basis, cal_dt AS event_dt, day_no,
           news.op_profit - old.op_profit AS profit_change
    FROM news ASOF JOIN trading_days ON recv_dt < cal_dt
    LEFT JOIN (FROM usable WHERE table_name = 'quarterly' AND on_calendar) AS old
        ON old.sym_cd = news.sym_cd AND date_diff('month', old.base_dt, news.base_dt) = 12
       AND old.recv_ts < cal_dt AND old.replaced_ts >= cal_dt
), days AS (
    SELECT events.* EXCLUDE (day_no), stock.entry_no - day_no AS n, stock.ret - market.ret AS excess
    FROM events JOIN clean_returns AS stock USING (sym_cd)
    JOIN clean_returns AS market ON market.sym_cd = 'I.001' AND market.base_dt = stock.base_dt
)
SELECT * EXCLUDE (n, excess), count(*)::INT AS n_days,
       round(sum(excess) FILTER (n < 0), 10) AS before_ret,
       round(sum(excess) FILTER (n IN (0, 1)), 10) AS event_ret,
       round(sum(excess) FILTER (n > 1), 10) AS drift_ret
FROM days WHERE n BETWEEN -20 AND 60 AND excess IS NOT NULL
GROUP BY ALL
