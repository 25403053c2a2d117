-- uses: current_rows
SELECT base_dt, sym_cd, close_px FROM current_rows
WHERE source = 'vendor_daily' AND volume > 0
  AND (base_dt BETWEEN '2023-10-01' AND '2023-12-31'
       OR base_dt = '2023-03-31' OR base_dt >= '2024-06-17')
