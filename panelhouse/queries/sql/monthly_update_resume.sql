-- uses: monthly_update
SELECT table_name, sym_cd, count(*) AS n_rows, min(base_dt) AS first_dt, max(base_dt) AS last_dt,
       last(amount ORDER BY base_dt) AS last_amount
FROM monthly_update GROUP BY ALL
