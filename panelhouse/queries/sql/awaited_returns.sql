-- uses: loaded_universe, loaded_spans, daily_update, successive_daily_updates, trading_days
-- A run searches only if it has a trading day to catch up, and its note stays one day behind it.
SELECT sym_cd, DATE '2024-04-02' AS awaited_since,
       CASE WHEN (SELECT max(cal_dt) FROM trading_days WHERE cal_dt < '2024-04-27')
                 > (SELECT max(base_dt) FROM daily_update) THEN DATE '2024-04-26'
            WHEN (SELECT max(cal_dt) FROM trading_days WHERE cal_dt < '2024-04-21')
                 > (SELECT last_dt FROM loaded_spans WHERE table_name = 'returns')
                 THEN DATE '2024-04-20'
            ELSE DATE '2024-04-01' END AS searched_until
FROM loaded_universe ANTI JOIN successive_daily_updates USING (sym_cd)
