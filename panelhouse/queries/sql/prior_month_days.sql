-- uses: request_months, trading_days
SELECT req_id, cal_dt
FROM request_months JOIN trading_days ON date_trunc('month', cal_dt) = month_ts - INTERVAL 1 MONTH
WHERE lagged AND freq = 'D'
