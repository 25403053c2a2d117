-- uses: current_rows
WITH figures AS (
    SELECT source, sym_cd, strftime(base_dt, '%Y') AS year,
           unnest(['revenue', 'op_profit', 'net_income']) AS measure,
           unnest([revenue, op_profit, net_income]) AS amount
    FROM current_rows WHERE on_calendar AND source IN ('vendor_annual', 'vendor_quarterly')
)
SELECT sym_cd, year, measure, years.amount AS annual_value, count(quarters.amount)::INT AS n_quarters,
       if(n_quarters = 4, sum(quarters.amount), NULL)::BIGINT AS quarter_sum,
       years.amount - quarter_sum AS difference
FROM (FROM figures WHERE source = 'vendor_annual') AS years
LEFT JOIN (FROM figures WHERE source = 'vendor_quarterly') AS quarters USING (sym_cd, year, measure)
GROUP BY sym_cd, year, measure, years.amount
