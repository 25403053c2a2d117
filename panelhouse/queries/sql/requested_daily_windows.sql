-- uses: lookback_window, fiscal_lookback_window, clean_daily
SELECT req_id, count(base_dt)::INT AS n_days,
       arg_min(close_px, base_dt) AS first_close, arg_max(close_px, base_dt) AS last_close,
       max(close_px) AS high_close, sum(volume)::BIGINT AS total_volume
FROM range_requests AS requests
JOIN (FROM lookback_window UNION ALL BY NAME FROM fiscal_lookback_window) USING (req_id)
LEFT JOIN clean_daily AS daily
       ON daily.sym_cd = requests.sym_cd AND base_dt BETWEEN start_dt AND end_dt
WHERE requests.sym_cd IS NOT NULL AND start_dt IS NOT NULL
GROUP BY req_id
