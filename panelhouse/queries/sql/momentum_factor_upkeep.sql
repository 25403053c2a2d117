-- uses: initial_load, monthly_update, snapshots
-- The loaded months see the panels of the load, and the added month those after the update.
WITH months AS (
    SELECT is_added, table_name, sym_cd, date_trunc('month', base_dt) AS month_ts,
           product(1 + amount) - 1 AS ret
    FROM (SELECT *, false AS is_added FROM initial_load UNION ALL SELECT *, true FROM monthly_update)
    WHERE table_name = 'returns' AND amount IS NOT NULL
    GROUP BY ALL
), highs AS (
    SELECT base_mt, sym_cd, arg_max(amount, prices.base_dt) / max(amount) AS near_high
    FROM snapshots
    JOIN (SELECT *, false AS is_added FROM initial_load UNION ALL SELECT *, true FROM monthly_update)
         AS prices USING (sym_cd)
    WHERE table_name = 'daily' AND amount > 0 AND is_added = (base_mt = '2024-05')
      AND date_diff('month', prices.base_dt, snapshots.base_dt) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT base_mt, members.sym_cd, count(ret)::INT AS n_months,
       product(1 + ret) FILTER (month_ts < date_trunc('month', base_dt)) - 1 AS momentum,
       stddev_samp(ret) AS volatility, near_high
FROM (FROM snapshots LEFT JOIN highs USING (base_mt, sym_cd)) AS members
LEFT JOIN months ON months.sym_cd = members.sym_cd AND is_added = (base_mt = '2024-05')
                AND month_ts <= base_dt AND month_ts > date_trunc('month', base_dt) - INTERVAL 1 YEAR
WHERE sym_obj AND base_mt BETWEEN '2023-01' AND '2024-05'
GROUP BY base_mt, members.sym_cd, near_high
