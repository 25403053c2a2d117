-- uses: clean_daily, split_days
SELECT daily.sym_cd, base_dt, coalesce(max(ratio) FILTER (split_dt = base_dt), 1) AS split_ratio,
       close_px / coalesce(product(ratio) FILTER (split_dt > base_dt), 1) AS adjusted_close,
       volume * coalesce(product(ratio) FILTER (split_dt > base_dt), 1) AS adjusted_volume
FROM clean_daily AS daily LEFT JOIN split_days USING (sym_cd)
GROUP BY daily.sym_cd, base_dt, close_px, volume
