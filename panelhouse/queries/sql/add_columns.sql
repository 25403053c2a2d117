-- uses: initial_load, snapshots, current_rows
WITH added AS (
    SELECT table_name, column_name FROM column_catalogue WHERE to_add
    INTERSECT
    FROM (VALUES ('daily', 'foreign_pct'), ('daily', 'short_volume'), ('quarterly', 'op_cash_flow'),
                 ('annual', 'op_cash_flow'), ('annual', 'dividends'), ('month_end', 'analyst_cnt'),
                 ('month_end', 'target_px'), ('month_end', 'remark'))
), supplied AS (
    FROM current_rows
    ANTI JOIN (SELECT 'month_end' AS table_name, * FROM snapshots WHERE NOT sym_obj)
         USING (table_name, sym_cd, base_dt)
)
SELECT table_name, column_name, sym_cd, count(*) AS n_rows,
       count(if(column_name = 'remark', length(remark), number)) AS n_filled, max(number) AS max_value
FROM (
    SELECT table_name, column_name, sym_cd, remark,
           CASE column_name WHEN 'foreign_pct' THEN foreign_pct WHEN 'short_volume' THEN short_volume
                            WHEN 'op_cash_flow' THEN op_cash_flow WHEN 'dividends' THEN dividends
                            WHEN 'analyst_cnt' THEN analyst_cnt WHEN 'target_px' THEN target_px
           END AS number
    FROM initial_load JOIN added USING (table_name)
    LEFT JOIN supplied USING (table_name, sym_cd, base_dt)
)
GROUP BY ALL
