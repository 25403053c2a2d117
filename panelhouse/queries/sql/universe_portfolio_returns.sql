-- uses: snapshots, monthly_excess_returns, clean_returns
SELECT *,
       (SELECT product(1 + ret) - 1 FROM clean_returns
        WHERE sym_cd = 'I.101' AND strftime(base_dt, '%Y-%m') = base_mt) AS index_ret,
       product(1 + coalesce(cap_ret, 0)) OVER (ORDER BY base_mt) AS cap_growth
FROM (
    SELECT base_mt, count(*) AS n_symbols, avg(coalesce(ret, 0)) AS equal_ret,
           sum(coalesce(ret, 0) * mkt_cap) / nullif(sum(mkt_cap), 0) AS cap_ret
    FROM snapshots
    LEFT JOIN monthly_excess_returns AS earned ON earned.sym_cd = snapshots.sym_cd AND ret_mt = base_mt
    WHERE sym_obj GROUP BY base_mt
)
