-- uses: current_rows, trading_days
WITH present AS (
    SELECT source, sym_cd, entry_no AS day_no FROM current_rows
    WHERE source IN ('vendor_daily', 'vendor_returns') AND on_calendar
), absent AS (
    SELECT source, sym_cd, unnest(range(min(day_no), max(day_no))) AS day_no
    FROM present GROUP BY source, sym_cd
    EXCEPT FROM present
)
SELECT source AS table_name, sym_cd, min(cal_dt) AS gap_start, max(cal_dt) AS gap_end,
       count(*)::INT AS n_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY source, sym_cd ORDER BY day_no) AS gap
      FROM absent JOIN trading_days USING (day_no))
GROUP BY source, sym_cd, gap
