WITH cells AS (
    SELECT table_name, sym_cd, period, basis, as_of = 'infinity' AS is_new,
           unnest(['basis', 'revenue', 'op_profit', 'net_income', 'equity', 'revenue_ttm',
                   'net_income_ttm', 'q4_revenue', 'roe']) AS column_name,
           unnest([NULL, revenue, op_profit, net_income, equity, revenue_ttm,
                   net_income_ttm, q4_revenue, roe]) AS amount
    FROM {{derived_rows with stored_accounts for accounts_by_day}}
)
SELECT table_name, sym_cd, period, column_name,
       max(amount) FILTER (NOT is_new) AS old_value, max(amount) FILTER (is_new) AS new_value,
       max(basis) FILTER (NOT is_new) AS old_basis, max(basis) FILTER (is_new) AS new_basis
FROM cells
GROUP BY ALL
HAVING if(column_name = 'basis', old_basis IS DISTINCT FROM new_basis,
          round(old_value, 10) IS DISTINCT FROM round(new_value, 10))
