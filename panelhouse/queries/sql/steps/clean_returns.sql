-- uses: current_rows
SELECT source = 'index_returns' AS is_index, sym_cd, base_dt, entry_no, ret
FROM current_rows WHERE table_name = 'returns' AND on_calendar
