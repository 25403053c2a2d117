-- uses: snapshots
SELECT base_mt, grain,
       if(grain LIKE 'market%', coalesce(market, ''), 'ALL') AS mkt_cd,
       if(grain LIKE '%sector', coalesce(sector, ''), 'ALL') AS sec_krx,
       count(*) AS n_symbols, sum(mkt_cap)::DECIMAL(38, 0) AS total_cap,
       sum(mkt_cap) / nullif(max(month_cap), 0) AS weight,
       first(sym_cd ORDER BY mkt_cap DESC, sym_cd) AS largest_cd
FROM (
    SELECT base_mt, mkt_cd AS market, sec_krx AS sector, sym_cd, mkt_cap,
           sum(mkt_cap) OVER (PARTITION BY base_mt) AS month_cap,
           unnest(['market_sector', 'market', 'sector', 'total']) AS grain
    FROM snapshots WHERE sym_obj
)
GROUP BY ALL
