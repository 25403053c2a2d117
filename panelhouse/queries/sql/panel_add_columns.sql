-- uses: usable, current_rows
SELECT base_dt, sym_cd, stored.close_px, stored.volume, stored.trd_amt, stored.shares_out,
       fresh.foreign_pct, fresh.short_volume
FROM usable AS stored JOIN current_rows AS fresh USING (source, sym_cd, base_dt)
WHERE source = 'vendor_daily' AND stored.recv_ts < '2024-04-02' AND stored.replaced_ts >= '2024-04-02'
