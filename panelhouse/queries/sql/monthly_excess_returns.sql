-- uses: clean_returns
SELECT stock.sym_cd, strftime(base_dt, '%Y-%m') AS ret_mt, count(*)::INT AS n_days,
       product(1 + stock.ret) - 1 AS ret, product(1 + coalesce(market.ret, 0)) - 1 AS index_ret,
       product(1 + stock.ret) - product(1 + coalesce(market.ret, 0)) AS excess_ret
FROM clean_returns AS stock
LEFT JOIN (FROM clean_returns WHERE sym_cd = 'I.001') AS market USING (base_dt)
WHERE NOT stock.is_index AND stock.ret IS NOT NULL
GROUP BY ALL
