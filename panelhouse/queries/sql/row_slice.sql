-- uses: current_rows
SELECT row_number() OVER (ORDER BY base_dt, sym_cd) - 1 AS pos, base_dt, sym_cd, ret
FROM current_rows WHERE source = 'vendor_returns'
QUALIFY pos >= 100 AND pos < count(*) OVER () - 100 AND ret < 0
