-- uses: current_rows
SELECT sym_cd, base_dt, entry_no, close_px, volume, trd_amt, shares_out
FROM current_rows WHERE source = 'vendor_daily' AND on_calendar
