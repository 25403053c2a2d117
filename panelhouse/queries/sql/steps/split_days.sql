-- uses: clean_daily
SELECT sym_cd, base_dt AS split_dt, shares_out / lag(shares_out) OVER days AS ratio
FROM clean_daily WHERE close_px > 0 AND shares_out > 0
WINDOW days AS (PARTITION BY sym_cd ORDER BY base_dt)
QUALIFY greatest(ratio, 1 / ratio) >= 1.5
    AND abs(ln(ratio * close_px / lag(close_px) OVER days)) < abs(ln(ratio)) / 2
