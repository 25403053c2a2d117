-- uses: resolve_range, trading_days
SELECT req_id, cal_dt, (row_number() OVER (PARTITION BY req_id ORDER BY cal_dt))::INT AS day_no
FROM range_requests JOIN resolve_range USING (req_id)
JOIN trading_days ON cal_dt BETWEEN first_dt AND last_dt
WHERE NOT lagged AND coalesce(freq, 'D') = 'D'
