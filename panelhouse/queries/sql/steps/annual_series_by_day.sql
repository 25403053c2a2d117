-- uses: accounts_by_day
WITH years AS (
    SELECT as_of, sym_cd, year(base_dt) AS year_no,
           CASE WHEN a.source IS NOT NULL THEN 'annual' WHEN c.source IS NOT NULL THEN 'confirmed'
                ELSE 'provisional' END AS basis,
           a.revenue, a.net_income, if(a.source IS NOT NULL, a.equity, c.equity) AS equity,
           if(c.source IS NOT NULL, c.revenue, p.revenue) AS q4_revenue
    FROM (FROM accounts_by_day WHERE source = 'vendor_annual') AS a
    FULL JOIN (FROM accounts_by_day WHERE source = 'vendor_quarterly') AS c
         USING (as_of, sym_cd, base_dt)
    FULL JOIN (FROM accounts_by_day WHERE source = 'vendor_provisional') AS p
         USING (as_of, sym_cd, base_dt)
    WHERE month(base_dt) = 12
)
SELECT now.as_of, now.sym_cd, now.year_no::VARCHAR AS year, now.basis, now.revenue, now.net_income,
       now.equity, now.q4_revenue,
       if(now.equity + past.equity > 0, now.net_income / ((now.equity + past.equity) / 2), NULL) AS roe
FROM years AS now
LEFT JOIN years AS past
       ON past.as_of = now.as_of AND past.sym_cd = now.sym_cd AND past.year_no = now.year_no - 1
