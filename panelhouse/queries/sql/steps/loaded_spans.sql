-- uses: initial_load
SELECT table_name, min(base_dt) AS first_dt, max(base_dt) AS last_dt FROM initial_load GROUP BY ALL
