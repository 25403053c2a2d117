-- uses: snapshots, load_deliveries
SELECT table_name, sym_cd, base_dt, amount FROM load_deliveries
WHERE recv_ts < '2024-04-02' AND replaced_ts >= '2024-04-02'
UNION ALL
SELECT 'month_end', sym_cd, base_dt, mkt_cap FROM snapshots
WHERE base_mt BETWEEN '2023-01' AND '2024-04'
