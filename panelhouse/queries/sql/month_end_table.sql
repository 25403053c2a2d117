-- uses: snapshots, current_rows
SELECT snapshots.*, industry_cd, float_pct, on_watch
FROM snapshots
LEFT JOIN current_rows AS vendor
       ON source = 'vendor_month_end' AND vendor.base_dt = snapshots.base_dt
      AND vendor.sym_cd = if(sym_obj, snapshots.sym_cd, NULL)
WHERE base_mt BETWEEN '2023-03' AND '2024-06'
