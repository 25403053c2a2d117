-- uses: snapshots
SELECT base_mt,
       CASE WHEN sym_obj THEN 'eligible' WHEN sym_cd NOT LIKE '%0' THEN 'not_common'
            WHEN sym_cd LIKE '9%' THEN 'foreign' WHEN inv_com THEN 'fund' ELSE 'spac' END AS outcome,
       count(*) AS n_symbols, sum(mkt_cap)::DECIMAL(38, 0) AS total_cap
FROM snapshots GROUP BY ALL
