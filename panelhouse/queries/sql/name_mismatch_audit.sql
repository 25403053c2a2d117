-- uses: security_master, index_members, investment_companies
SELECT base_dt, sym_cd, flag, sym_nm, other_nm, sym_obj,
       sym_obj AND NOT EXISTS (
           SELECT 1 FROM investment_companies AS funds
           WHERE funds.base_dt = master.base_dt AND funds.sym_cd = master.sym_cd
       ) AS sym_obj_by_code
FROM security_master AS master
JOIN (
    SELECT base_dt, sym_cd, 'ksp_200' AS flag, min(sym_nm) AS other_nm
    FROM index_members WHERE ksp_200 GROUP BY ALL
    UNION ALL
    SELECT base_dt, sym_cd, 'ksq_bc', min(sym_nm) FROM index_members WHERE ksq_bc GROUP BY ALL
    UNION ALL
    SELECT base_dt, sym_cd, 'inv_com', min(sym_nm) FROM investment_companies GROUP BY ALL
) USING (base_dt, sym_cd)
WHERE NOT CASE flag WHEN 'ksp_200' THEN ksp_200 WHEN 'ksq_bc' THEN ksq_bc ELSE inv_com END
