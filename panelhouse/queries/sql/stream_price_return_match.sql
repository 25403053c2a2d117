-- uses: current_rows
SELECT sym_cd, base_dt,
       CASE WHEN count(*) = 2 THEN 'both' WHEN min(source) = 'vendor_daily' THEN 'price_only'
            ELSE 'return_only' END AS status,
       max(close_px) AS close_px, max(ret) AS ret
FROM current_rows WHERE source IN ('vendor_daily', 'vendor_returns') GROUP BY sym_cd, base_dt
