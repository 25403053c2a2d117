-- uses: usable
SELECT sym_cd, min(recv_ts) AS first_seen, max(recv_ts) AS last_seen,
       min(base_dt) AS first_dt, max(base_dt) AS last_dt,
       last(close_px ORDER BY base_dt, recv_ts, delivery_id) AS last_close
FROM usable WHERE source = 'vendor_daily' GROUP BY sym_cd
