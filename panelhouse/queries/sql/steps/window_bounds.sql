-- uses: lookback_window, fiscal_lookback_window
SELECT unnest(['start_dt', 'end_dt']) AS kind, req_id::VARCHAR AS item,
       unnest([start_dt, end_dt]) AS item_dt
FROM (FROM lookback_window UNION ALL BY NAME FROM fiscal_lookback_window)
