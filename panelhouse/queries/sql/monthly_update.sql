-- uses: initial_load, loaded_spans, loaded_universe, panel_deliveries, snapshots, trading_days
WITH fresh AS (
    FROM panel_deliveries WHERE recv_ts < '2024-05-02' AND replaced_ts >= '2024-05-02'
), eligible AS (
    SELECT sym_cd FROM snapshots WHERE sym_obj AND base_mt = '2024-05'
), retained AS (
    FROM eligible INTERSECT FROM loaded_universe
), with_recent AS (
    SELECT *, 0 AS step FROM initial_load
    WHERE NOT (table_name = 'quarterly_prv' AND base_dt >= '2024-01-01' AND sym_cd IN (FROM retained))
    UNION ALL
    SELECT table_name, sym_cd, base_dt, amount, 1 FROM fresh SEMI JOIN retained USING (sym_cd)
    WHERE strftime(base_dt, '%Y-%m') = CASE table_name
        WHEN 'daily' THEN '2024-04' WHEN 'quarterly' THEN '2023-12'
        WHEN 'quarterly_prv' THEN '2024-03' WHEN 'annual' THEN '2023-12' END
), history AS (
    SELECT table_name, sym_cd, base_dt, amount, 2 FROM fresh
    JOIN (SELECT table_name, min(base_dt) AS first_dt, max(base_dt) AS last_dt
          FROM with_recent WHERE table_name <> 'returns' GROUP BY ALL) USING (table_name)
    WHERE base_dt BETWEEN first_dt AND last_dt AND sym_cd IN (FROM eligible EXCEPT FROM retained)
), new_returns AS (
    SELECT table_name, sym_cd, base_dt, amount, 3 FROM fresh JOIN loaded_spans USING (table_name)
    WHERE table_name = 'returns' AND (is_index OR sym_cd IN (FROM loaded_universe UNION FROM eligible))
      AND base_dt >= first_dt AND base_dt < '2024-05-02'
      AND (base_dt > last_dt
           OR NOT is_index
              AND sym_cd NOT IN (SELECT sym_cd FROM initial_load WHERE table_name = 'returns'))
      AND EXISTS (FROM trading_days WHERE cal_dt > last_dt AND cal_dt < '2024-05-02')
)
SELECT table_name, sym_cd, base_dt, amount
FROM (
    FROM with_recent UNION ALL FROM history UNION ALL FROM new_returns
    UNION ALL SELECT 'month_end', sym_cd, base_dt, mkt_cap, 4 FROM snapshots WHERE base_mt = '2024-05'
)
QUALIFY step = max(step) OVER (PARTITION BY table_name, sym_cd, base_dt)
