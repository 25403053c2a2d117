-- uses: current_rows
SELECT base_dt, sym_cd, close_px, volume, trd_amt, shares_out FROM current_rows
WHERE source = 'vendor_daily' AND (volume = 0 OR base_dt >= '2024-06-01') IS NOT TRUE
