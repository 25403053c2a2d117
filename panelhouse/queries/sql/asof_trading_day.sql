-- uses: trading_days
SELECT delivery_id, recv_dt,
       (SELECT max(cal_dt) FROM trading_days WHERE cal_dt <= recv_dt) AS asof_dt,
       (SELECT max(cal_dt) FROM trading_days WHERE cal_dt < recv_dt) AS prev_dt,
       (SELECT min(cal_dt) FROM trading_days WHERE cal_dt > recv_dt) AS next_dt,
       if(base_dt IS NULL, NULL,
          (SELECT count(*) FROM trading_days WHERE cal_dt > base_dt AND cal_dt <= recv_dt))::INT
           AS days_late
FROM (SELECT DISTINCT delivery_id, base_dt, recv_ts::DATE AS recv_dt FROM vendor_daily)
