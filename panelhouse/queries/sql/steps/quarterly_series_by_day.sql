-- uses: accounts_by_day
WITH chosen AS (
    SELECT *, if(source = 'vendor_quarterly', 'confirmed', 'provisional') AS basis
    FROM accounts_by_day WHERE source <> 'vendor_annual'
    QUALIFY row_number() OVER (PARTITION BY as_of, sym_cd, base_dt ORDER BY basis) = 1
)
SELECT as_of, sym_cd, strftime(now.base_dt, '%Y%m') AS quarter, now.basis,
       now.revenue, now.op_profit, now.net_income, now.equity,
       if(count(past.revenue) = 4, sum(past.revenue), NULL)::BIGINT AS revenue_ttm,
       if(count(past.net_income) = 4, sum(past.net_income), NULL)::BIGINT AS net_income_ttm
FROM chosen AS now JOIN chosen AS past USING (as_of, sym_cd)
WHERE date_diff('quarter', past.base_dt, now.base_dt) BETWEEN 0 AND 3
GROUP BY ALL
