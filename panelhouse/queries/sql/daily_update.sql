-- uses: initial_load, loaded_spans, loaded_universe, panel_deliveries, trading_days
SELECT base_dt, sym_cd, amount AS ret FROM initial_load WHERE table_name = 'returns'
UNION ALL
SELECT base_dt, sym_cd, amount FROM panel_deliveries JOIN loaded_spans USING (table_name)
WHERE table_name = 'returns' AND recv_ts < '2024-04-21' AND replaced_ts >= '2024-04-21'
  AND (is_index OR sym_cd IN (FROM loaded_universe))
  AND base_dt >= first_dt AND base_dt < '2024-04-21'
  AND (base_dt > last_dt
       OR NOT is_index
          AND sym_cd NOT IN (SELECT sym_cd FROM initial_load WHERE table_name = 'returns'))
  AND EXISTS (FROM trading_days WHERE cal_dt > last_dt AND cal_dt < '2024-04-21')
