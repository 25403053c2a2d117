-- uses: snapshots
SELECT DISTINCT sym_cd FROM snapshots WHERE sym_obj AND base_mt BETWEEN '2023-01' AND '2024-04'
