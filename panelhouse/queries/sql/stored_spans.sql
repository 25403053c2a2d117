-- uses: monthly_update
SELECT table_name, min(base_dt) AS first_dt, max(base_dt) AS last_dt,
       count(DISTINCT date_trunc('month', base_dt)) AS n_months
FROM monthly_update GROUP BY table_name
