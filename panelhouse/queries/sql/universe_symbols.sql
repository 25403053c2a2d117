-- uses: snapshots
SELECT sym_cd, 'A' || sym_cd AS vendor_cd, min(base_mt) AS first_mt, max(base_mt) AS last_mt,
       count(*)::INT AS n_months
FROM snapshots WHERE sym_obj AND base_mt BETWEEN '2023-07' AND '2024-06' GROUP BY sym_cd
