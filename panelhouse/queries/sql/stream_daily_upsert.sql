-- uses: current_rows
SELECT base_dt, sym_cd, delivery_id, close_px, volume, trd_amt, shares_out
FROM current_rows WHERE source = 'vendor_daily'
