-- uses: usable, initial_load, monthly_update, loaded_spans, snapshots
WITH reports AS (
    SELECT *, strftime(base_dt, '%Y%m') AS quarter FROM usable
    WHERE series = 'Q' AND on_calendar AND NOT withdrawn
), loaded AS (
    FROM reports SEMI JOIN initial_load USING (table_name, sym_cd, base_dt)
    WHERE recv_ts < '2024-04-02' AND replaced_ts >= '2024-04-02'
), members AS (
    SELECT sym_cd, min(base_mt) = '2024-05' AS is_new FROM snapshots
    WHERE sym_obj AND base_mt >= '2023-01' GROUP BY ALL HAVING bool_or(base_mt = '2024-05')
), fetched AS (
    SELECT reports.* FROM reports JOIN members USING (sym_cd)
    WHERE recv_ts < '2024-05-02' AND replaced_ts >= '2024-05-02'
      AND (is_new OR quarter = if(table_name = 'quarterly', '202312', '202403'))
), inputs AS (
    SELECT 'load' AS step, * FROM loaded
    UNION ALL
    SELECT 'widen', reports.* FROM reports JOIN loaded_spans USING (table_name)
    SEMI JOIN initial_load USING (table_name, sym_cd)
    WHERE table_name = 'quarterly' AND base_dt BETWEEN first_dt AND last_dt
      AND recv_ts < '2024-04-21' AND replaced_ts >= '2024-04-21'
    UNION ALL
    SELECT 'update', *
    FROM (FROM fetched UNION ALL FROM loaded ANTI JOIN fetched USING (table_name, sym_cd, base_dt))
    SEMI JOIN monthly_update USING (table_name, sym_cd, base_dt)
), derived AS (
    SELECT step, sym_cd, quarter, if(table_name = 'quarterly', 'confirmed', 'provisional') AS basis,
           if(revenue > 0, op_profit / revenue, NULL) AS op_margin,
           if(count(op_cash_flow) OVER a_year = 4, sum(op_cash_flow) OVER a_year, NULL)::BIGINT
               AS cash_flow_ttm
    FROM (FROM inputs QUALIFY table_name = min(table_name) OVER (PARTITION BY step, sym_cd, base_dt))
    WINDOW a_year AS (PARTITION BY step, sym_cd ORDER BY entry_no RANGE 3 PRECEDING)
)
SELECT * EXCLUDE (step) FROM derived WHERE step = 'update' AND quarter >= '202312'
UNION ALL
SELECT sym_cd, quarter, old.basis, old.op_margin, added.cash_flow_ttm
FROM (FROM derived WHERE step = 'load' AND quarter < '202312') AS old
LEFT JOIN (FROM derived WHERE step = 'widen') AS added USING (sym_cd, quarter)
