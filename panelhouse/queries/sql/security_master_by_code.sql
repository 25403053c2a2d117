-- uses: security_master, name_mismatch_audit
SELECT master.* REPLACE (ksp_200 OR list_contains(lost, 'ksp_200') IS TRUE AS ksp_200,
                         ksq_bc OR list_contains(lost, 'ksq_bc') IS TRUE AS ksq_bc,
                         inv_com OR list_contains(lost, 'inv_com') IS TRUE AS inv_com,
                         coalesce(sym_obj_by_code, sym_obj) AS sym_obj)
FROM security_master AS master
LEFT JOIN (SELECT base_dt, sym_cd, sym_obj_by_code, list(flag) AS lost
           FROM name_mismatch_audit GROUP BY ALL) USING (base_dt, sym_cd)
