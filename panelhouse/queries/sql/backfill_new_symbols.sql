-- uses: panel_deliveries, loaded_spans, loaded_universe, snapshots
SELECT table_name, sym_cd, base_dt, amount FROM panel_deliveries JOIN loaded_spans USING (table_name)
WHERE replaced_ts = 'infinity' AND base_dt BETWEEN first_dt AND last_dt AND NOT is_index
  AND sym_cd IN (SELECT sym_cd FROM snapshots WHERE sym_obj AND base_mt IN ('2024-05', '2024-06')
                 EXCEPT FROM loaded_universe)
