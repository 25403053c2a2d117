-- uses: factor_values, monthly_excess_returns
SELECT base_mt, factor, quintile::INT AS quintile, count(*) AS n_symbols,
       avg(coalesce(ret, 0)) AS equal_ret,
       sum(coalesce(ret, 0) * mkt_cap) / nullif(sum(mkt_cap), 0) AS cap_ret
FROM (
    SELECT *, 1 + 5 * (row_number() OVER (peers ORDER BY round(amount, 10), sym_cd) - 1)
                  // count(*) OVER peers AS quintile
    FROM factor_values WINDOW peers AS (PARTITION BY base_mt, factor)
) AS ranked
LEFT JOIN monthly_excess_returns AS earned ON earned.sym_cd = ranked.sym_cd AND ret_mt = base_mt
GROUP BY ALL
