-- uses: accounts_by_day, retained_and_new_symbols
SELECT base_dt, sym_cd, revenue, op_profit, net_income
FROM (
    SELECT *, base_dt >= '2023-10-01' AND sym_cd IN (
                  SELECT sym_cd FROM retained_and_new_symbols
                  WHERE base_mt = '2024-04' AND status = 'retained') AS restated
    FROM accounts_by_day WHERE source = 'vendor_provisional'
)
WHERE if(restated, as_of = '2024-04-02' AND base_dt <= '2023-12-31', as_of = '2024-03-02')
