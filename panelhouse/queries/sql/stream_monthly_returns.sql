-- uses: clean_returns
SELECT sym_cd, strftime(base_dt, '%Y-%m') AS ret_mt, count(*)::INT AS n_days, max(base_dt) AS last_dt,
       product(1 + ret) - 1 AS ret
FROM clean_returns WHERE NOT is_index AND ret IS NOT NULL GROUP BY ALL
