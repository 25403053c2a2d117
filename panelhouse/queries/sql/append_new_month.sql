-- uses: snapshots
SELECT * FROM snapshots
WHERE base_mt BETWEEN '2023-01' AND '2024-01' OR base_mt = '2024-03'
   OR base_mt = '2024-02' AND '2024-03' NOT IN (SELECT base_mt FROM snapshots)
