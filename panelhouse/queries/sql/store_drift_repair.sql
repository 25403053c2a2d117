-- uses: load_deliveries
SELECT table_name, sym_cd, base_dt,
       CASE WHEN stored.measures IS NULL THEN 'insert' WHEN target.measures IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       stored.amount AS old_amount, target.amount AS new_amount
FROM (FROM load_deliveries WHERE recv_ts < '2024-04-02' AND replaced_ts >= '2024-04-02') AS stored
FULL JOIN (FROM load_deliveries WHERE replaced_ts = 'infinity') AS target
     USING (table_name, sym_cd, base_dt)
WHERE stored.measures IS DISTINCT FROM target.measures
