-- uses: resolve_range
SELECT req_id, coalesce(lagged, true) AS lagged, coalesce(freq, 'D') AS freq,
       unnest(generate_series(date_trunc('month', first_dt), last_dt, INTERVAL 1 MONTH)) AS month_ts
FROM range_requests JOIN resolve_range USING (req_id)
