-- uses: daily_update, loaded_universe, panel_deliveries, trading_days
-- The second run as if it searched all arrivals again.
FROM daily_update
UNION ALL
SELECT base_dt, sym_cd, amount
FROM panel_deliveries, (SELECT min(base_dt) AS first_dt, max(base_dt) AS last_dt FROM daily_update)
WHERE table_name = 'returns' AND recv_ts < '2024-04-27' AND replaced_ts >= '2024-04-27'
  AND (is_index OR sym_cd IN (FROM loaded_universe))
  AND base_dt >= first_dt AND base_dt < '2024-04-27'
  AND (base_dt > last_dt OR NOT is_index AND sym_cd NOT IN (SELECT sym_cd FROM daily_update))
  AND EXISTS (FROM trading_days WHERE cal_dt > last_dt AND cal_dt < '2024-04-27')
